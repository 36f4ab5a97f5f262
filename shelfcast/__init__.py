"""Retail demand forecasting and replenishment planning on Apache Spark."""

__version__ = "0.1.0"
