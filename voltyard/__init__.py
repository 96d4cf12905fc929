"""Spark analytics for fleets of grid-scale battery storage sites."""

__version__ = "0.1.0"
