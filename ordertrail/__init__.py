"""Order event analytics on Spark: from a shop's exports to events, fact tables and reports."""

__version__ = "0.1.0"
