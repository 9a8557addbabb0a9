"""Group-fair clustering and stream frequency analytics on Apache Spark."""

__version__ = "0.1.0"
