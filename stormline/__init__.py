"""Weather-station telemetry analytics on Apache Spark.

Two keyed topics of JSON records, station readings and station alerts, are
decoded once into typed frames and then aggregated, joined over time bands,
windowed by hour and published, by batch jobs over stored record tables and
by Structured Streaming jobs over the same records arriving as files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
