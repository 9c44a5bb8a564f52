"""E-commerce data ingestion, validation and analytics with Apache Spark."""

__version__ = "0.1.0"
