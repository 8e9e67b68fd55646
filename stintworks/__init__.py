"""A motor racing warehouse on Spark: load, merge, publish, audit, cubes, mining and models."""

__version__ = "0.1.0"
