"""Keelbook: Spark jobs that load, validate, update and analyse a boat booking registry."""

__version__ = "0.1.0"
