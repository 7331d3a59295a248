"""pitwall: incremental batch analytics of dated racing-data drops on Spark."""

__version__ = "0.1.0"
