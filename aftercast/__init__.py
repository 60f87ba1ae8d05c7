"""Aftercast: load weather forecasts and observations, match them, and score the forecasts on Spark."""

__version__ = "0.2.0"
