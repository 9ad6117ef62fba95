"""Security analytics for web access logs and endpoint telemetry, on Apache Spark."""

__version__ = "0.1.0"
