"""Ad viewability analytics on Spark: computes view rates from raw ``key=value`` log lines."""

__version__ = "0.1.0"
