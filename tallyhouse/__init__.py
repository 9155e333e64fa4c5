"""Consolidate manually maintained accounting records across business entities with Apache Spark."""

__version__ = "0.1.0"
