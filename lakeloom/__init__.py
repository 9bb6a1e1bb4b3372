"""lakeloom: lakehouse ELT on stock Apache Spark.

Bronze landing of raw files and feeds, silver cleaning and deduplication, gold star schemas
and aggregates, versioned table loads and streaming sinks, all written with the DataFrame and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
