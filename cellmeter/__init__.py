"""Usage analytics for a mobile network on Apache Spark: speed, batch and serving layers."""

__version__ = "0.2.0"
