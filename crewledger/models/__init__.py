"""Forecasts and models, fitted and applied on Spark. The driver collects only a few parameters."""
