"""Prepare, analyse and classify labelled email text with Spark."""

__version__ = "0.1.0"
