"""Spark jobs for e-commerce order analytics."""

__version__ = "0.1.0"
