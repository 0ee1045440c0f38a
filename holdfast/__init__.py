"""Holdfast: customer churn analytics on Apache Spark, from raw extracts to scores and reports."""

__version__ = "0.2.0"
