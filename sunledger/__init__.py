"""Telemetry analytics for fleets of photovoltaic inverters, on PySpark."""

__version__ = "0.1.0"
