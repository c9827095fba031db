"""Streaming sources of topic records.

Both sources yield the same columns: ``topic, kafka_partition, kafka_offset,
kafka_timestamp, key, value``. The Kafka source reads the live topics from the
earliest offset; the file source reads a folder (or one file) of records with
those columns, such as a topic dump, in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.tables import SCHEMAS, TOPIC_LOG, exact_glob


def file_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Parquet files, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[TOPIC_LOG])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path) if path.endswith(".parquet") else path)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Kafka, subscribed from the earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"),
        "key", "value")
