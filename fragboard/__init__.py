"""Leaderboards, data quality and player analytics for shooter match logs, on PySpark."""

__version__ = "0.1.0"
