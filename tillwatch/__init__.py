"""Fraud analytics for card payments on Apache Spark: features, training, serving and monitoring."""

__version__ = "0.1.0"
