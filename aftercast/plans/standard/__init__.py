"""Forecasts and observations from all providers, normalized to the standard measures, with zones and services."""
