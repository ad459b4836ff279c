"""Builds, serves and analyses a metadata catalog of many dbt projects on Apache Spark."""

__version__ = "0.1.0"
