"""Batch and streaming analytics of website consent events, on Spark."""

__version__ = "0.1.0"
