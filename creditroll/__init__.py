"""Spark jobs that load, link and report on a catalog of people and the titles they are known for."""

__version__ = "0.1.0"
