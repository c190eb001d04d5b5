"""Sources and sinks: raw exports, custom uploads, clean outputs and CSV exports."""
