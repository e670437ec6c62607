"""Assemble, profile, label and model state-by-year panels with PySpark."""

__version__ = "0.2.0"
