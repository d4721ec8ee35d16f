"""Bookkeeping and analytics for many personal ledgers at once, on Apache Spark."""

__version__ = "0.1.0"
