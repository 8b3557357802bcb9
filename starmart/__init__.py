"""Starmart builds, refreshes, checks and reports on a dimensional sales warehouse with PySpark."""

__version__ = "0.1.0"
