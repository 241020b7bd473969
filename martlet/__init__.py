"""Martlet: a marketplace data mart on Spark, from raw extracts to a star schema and its reports."""

__version__ = "0.1.0"
