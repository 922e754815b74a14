"""Operators: the per-series segmentation kernel and the Spark operators built on it."""
