"""Movie recommendation analytics on Spark: build models, recommendations and evaluation reports from ratings."""

__version__ = "0.1.0"
