"""Both dashboard views are published together, or not at all."""

import pytest

from souqflow.plans import dashboard


def test_publishes_all_datasets_with_equal_totals(spark, odd_dir, monkeypatch):
    assert dashboard.read_dashboard(spark, "executive", "revenue_by_city") is None

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(dashboard.reports, "category_channel_pivot", stopped)
        with pytest.raises(RuntimeError):
            dashboard.publish_dashboard(spark, odd_dir)
    assert dashboard.read_dashboard(spark, "executive", "daily_revenue") is None

    rows = {(r.view, r.dataset): r for r in dashboard.publish_dashboard(spark, odd_dir).collect()}
    assert len(rows) == 14 and all(r.row_count > 0 for r in rows.values())
    total = lambda name: rows["executive", name].total_revenue
    assert total("revenue_by_city") == pytest.approx(total("revenue_share_by_channel")) == pytest.approx(total("channel_bcg_matrix"))
    assert total("daily_revenue") == pytest.approx(total("revenue_moving_average"))
    assert {k[1] for k, r in rows.items() if r.total_revenue is None} == {
        "kpi_scorecard", "stock_risk_distribution", "issue_pareto", "lowest_stock_coverage", "department_issues",
    }
    written = dashboard.read_dashboard(spark, "executive", "revenue_by_city")
    assert written.count() == rows["executive", "revenue_by_city"].row_count
