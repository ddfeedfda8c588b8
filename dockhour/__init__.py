"""Hourly analytics and next-hour forecasts for docked bike-share telemetry, on Apache Spark."""

__version__ = "0.1.0"
