"""Features, forecasts and evaluation metrics for the daily distribution of monthly sales."""

__version__ = "0.1.0"
