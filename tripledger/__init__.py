"""Convert travel supplier statements into accounting journals with Apache Spark."""

__version__ = "0.1.0"
