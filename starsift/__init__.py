"""Review analytics on Spark: label, clean, train, score and monitor."""

__version__ = "0.1.0"
