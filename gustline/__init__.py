"""Wind telemetry on Spark: ingest weather replies, publish readings, alert and store them."""

__version__ = "0.1.0"
