"""Anomaly detection for large tables and event logs, built on PySpark DataFrames."""

__version__ = "0.1.0"
