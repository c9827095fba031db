"""Market data analytics on Spark.

Ranks an exchange's trading pairs, turns landed API responses and topic
messages into typed tables (in batch or with Structured Streaming), and
derives price indices, rolling volatility, rolling beta against a benchmark
pair and the reports built on them.
"""

__version__ = "0.1.0"
