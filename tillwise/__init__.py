"""Repurchase analytics on Spark: from raw invoice lines to scored, segmented customers."""

__version__ = "0.1.0"
