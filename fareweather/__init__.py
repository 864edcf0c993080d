"""Spark jobs and reports for analyzing how weather affects taxi trip duration."""

__version__ = "0.1.0"
