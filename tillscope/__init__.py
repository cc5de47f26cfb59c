"""Retail point-of-sale analytics on Spark: data health, promotions, price index and profiling."""

__version__ = "0.1.0"
