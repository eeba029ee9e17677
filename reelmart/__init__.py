"""A movie-ratings warehouse on Spark: CSV loads, a star schema and the analytics on top of it."""

__version__ = "0.1.0"
