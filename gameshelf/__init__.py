"""Analytics for video game catalogs on Apache Spark: loading, cleaning, reports, models and streaming."""

__version__ = "0.1.0"
