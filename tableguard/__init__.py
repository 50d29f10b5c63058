"""Load, validate, update and report on a set of related tables with Spark."""

__version__ = "0.1.0"
