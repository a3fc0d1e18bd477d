"""panelkit: panel time-series analytics for index and fund series on Spark.

The library turns landed market tables (price files, vendor quotes, fund flows,
intraday prints, stored forecasts) into a long ``(series, date)`` panel, derives
returns and rolling features, fits pooled forecasters with MLlib, turns
forecasts into long/flat/short positions and reports cost-adjusted equity.

Every operator takes and returns a ``DataFrame`` and is built from Spark SQL
functions, windows, joins and aggregations, so the same code runs on a laptop
or a cluster.  Subpackages:

- ``panelkit.sources``   reading, typing, de-duplicating and merging landed tables
- ``panelkit.functions`` column expressions (parsing, calendars, guarded statistics)
- ``panelkit.operators`` panel operators (windows, signals, as-of joins, reshapes, reports, models)
- ``panelkit.plans``     end-to-end jobs that chain operators and write tables
- ``panelkit.streaming`` Structured Streaming jobs that keep tables current
"""

__all__ = ["session"]
