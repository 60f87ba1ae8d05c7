"""Forecast verification: matching forecasts to the corresponding observations."""
