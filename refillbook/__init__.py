"""Pharmacy dispensing claims and return-visit schedules on Apache Spark."""

__version__ = "0.1.0"
