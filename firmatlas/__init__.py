"""Spark jobs that transform raw French business registry data into analysis-ready tables."""

__version__ = "0.1.0"
