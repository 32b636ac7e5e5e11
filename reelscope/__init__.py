"""Video engagement analytics on Apache Spark: from raw platform responses to reports and dashboards."""

__version__ = "0.3.1"
