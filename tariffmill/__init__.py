"""Charging, loading and auditing of utility consumption records on Apache Spark."""

__version__ = "0.1.0"
