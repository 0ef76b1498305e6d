"""driftwatch: measure how real-time departure predictions move, on Spark.

The library turns landed departure-feed snapshots into typed rows, follows each
(stop, trip, route) prediction over time, rolls the movement up into daily
summaries and route and stop trust scores, checks data quality, and trains a
Spark ML classifier that flags estimates likely to keep moving.

Modules:

- ``sources``: landed files, catalog tables, the route colour dimension.
- ``operators``: DataFrame-in, DataFrame-out building blocks (ingest
  normalisation, staging, ordered sequences, drift metrics, marts, reports,
  quality checks, the model).
- ``functions``: column expressions shared by the operators (keys, minute
  arithmetic, trust scoring).
- ``plans``: end-to-end jobs that read a folder of tables and run one report.
- ``streaming``: incremental ingest and continuously refreshed metrics.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
