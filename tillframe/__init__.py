"""Retail analytics on Spark: validated loads, exact indicators and restartable publishing."""

__version__ = "0.1.0"
