"""Count ride requests per zone and time window on Spark, and forecast the next window."""

__version__ = "0.1.0"
