"""beatline: daily incident dashboards, forecasts and model selection on Spark.

The package turns a table of timestamped, categorised incident records into
the datasets behind a daily dashboard (trend lines, district series, a weekly
map, top categories, latest records), a seasonal per-district forecast, and a
cross-validated comparison of tree, nearest-neighbour and kernel regressors.

Layout:

- ``sources``: declared schemas and readers for Parquet, CSV, JSON feed pages
  and GeoJSON boundary features.
- ``functions``: column expressions (event dates, week labels, casing, hashes).
- ``operators``: ``DataFrame -> DataFrame`` building blocks and the models.
- ``plans``: end-to-end jobs that read a data folder and return one result.
- ``streaming``: Structured Streaming jobs over the fetched feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
