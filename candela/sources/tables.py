"""Readers for the warehouse tables and landed responses.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.
Explicit schemas keep reads independent of file footers and let Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CANDLE_HISTORY = "candle_history"
TOPIC_LOG = "topic_log"
MARKET_SNAPSHOTS = "market_snapshots"
CATALOG_RESPONSES = "catalog_responses"
LOOKUP_RESPONSES = "lookup_responses"
CANDLE_RESPONSES = "candle_responses"

SCHEMAS = {
    CANDLE_HISTORY: "id STRING, timestamp TIMESTAMP, close DOUBLE, ingestion_timestamp TIMESTAMP, partition_date DATE",
    TOPIC_LOG: ("topic STRING, kafka_partition BIGINT, kafka_offset BIGINT, kafka_timestamp TIMESTAMP, "
                "key BINARY, value BINARY"),
    MARKET_SNAPSHOTS: ("id STRING, base_currency STRING, quote_currency STRING, display_name STRING, status STRING, "
                       "volume_30d DOUBLE, price DOUBLE, rank BIGINT, ingestion_timestamp TIMESTAMP, "
                       "partition_date DATE"),
    CATALOG_RESPONSES: "snapshot_date DATE, page BIGINT, fetched_at TIMESTAMP, status_code INT, body STRING",
    LOOKUP_RESPONSES: ("snapshot_date DATE, endpoint STRING, id STRING, fetched_at TIMESTAMP, status_code INT, "
                       "body STRING"),
    CANDLE_RESPONSES: ("id STRING, range_start TIMESTAMP, range_end TIMESTAMP, granularity STRING, "
                       "fetched_at TIMESTAMP, status_code INT, body STRING"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema.

    All times and dates are UTC, so the session time zone is pinned to UTC
    before any date is derived from a timestamp. Landed JSON may repeat a key;
    the last value counts, as in other parsers.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source takes a directory or a glob; wrapping the last
    character in brackets turns a single file (or folder) into a one-match glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
