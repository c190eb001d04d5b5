"""souqflow: retail data cleaning, KPIs, reports and promotion projections on Spark.

Every job is a DataFrame transformation built from native Spark expressions,
so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
