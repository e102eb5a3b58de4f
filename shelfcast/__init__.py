"""Retail demand forecasting on Apache Spark, from raw sales files to served forecasts."""

__version__ = "0.1.0"
