"""Change data capture on Spark: publish, decode, enrich and apply changes to a keyed user table."""

__version__ = "0.1.0"
