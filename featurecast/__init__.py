"""Feature engineering and market-value forecasting for football players, on Spark."""

__version__ = "0.1.0"
