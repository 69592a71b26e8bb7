"""Estimates, forecasts and fitted models. All data processing runs in Spark; the driver holds only parameters."""
