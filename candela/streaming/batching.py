"""Loading topic records in bounded batches.

The consumer loads at most 100 rows at a time, or whatever arrived within 60
seconds, and flushes the rest at shutdown. In Spark the time bound is the
processing-time trigger and the row bound is ``maxOffsetsPerTrigger`` on a
Kafka source. A file source has no per-record limit, so each micro-batch is
cut into load batches by offset: records of one topic partition whose offsets
share ``offset // max_rows`` form one load batch, which therefore never holds
more than ``max_rows`` records and needs no ordering window, whatever the
size of a partition. A micro-batch's rows are written in one job, tagged with
their load batch, into the micro-batch's own folder of the day-partitioned
table, and every load batch is recorded in a load log; a re-run micro-batch
replaces its own folders, so it loads nothing twice. ``availableNow`` drains what is left and stops, which is
the flush at shutdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.streaming.ingest import CANDLE_LOAD, TopicLoad, await_all

LOG_COLUMNS = ["micro_batch", "topic", "kafka_partition", "load_no", "rows", "accepted", "first_offset",
               "last_offset"]


def _load_writer(load: TopicLoad, out_dir: str, max_rows: int, as_of: Column):
    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = (load.normalize(batch.filter(F.col("topic") == load.topic), as_of)
                    .withColumn("load_no", F.floor(F.col("kafka_offset") / F.lit(max_rows)).cast("bigint"))
                    .withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
                    .persist())
        try:
            (numbered.filter(F.col("reason").isNull())
             .select(*load.columns, "kafka_partition", "load_no")
             .write.mode("overwrite").partitionBy("partition_date")
             .parquet(f"{out_dir}/{load.table}/micro_batch={batch_id}"))
            (numbered.groupBy("micro_batch", "topic", "kafka_partition", "load_no")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNull()).alias("accepted"),
                  F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
             .write.mode("overwrite").parquet(f"{out_dir}/load_log/micro_batch={batch_id}"))
        finally:
            numbered.unpersist()
    return write


def load_in_batches(spark: SparkSession, records: DataFrame, out_dir: str, as_of: Column | None = None,
                    load: TopicLoad = CANDLE_LOAD, max_rows: int = 100, interval: str | None = None) -> DataFrame:
    """Load a topic in batches of at most ``max_rows`` records; return the load log.

    With ``interval`` (for example ``"60 seconds"``) the query runs on a
    processing-time trigger until stopped; without it, it drains what is
    available and stops.
    """
    as_of = F.current_date() if as_of is None else as_of
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    q = (records.writeStream.foreachBatch(_load_writer(load, out_dir, max_rows, as_of))
         .option("checkpointLocation", f"{out_dir}/_checkpoints/{load.table}")
         .trigger(**trigger).start())
    await_all([q])
    return spark.read.parquet(f"{out_dir}/load_log").select(*LOG_COLUMNS)


def read_batched_table(spark: SparkSession, out_dir: str, load: TopicLoad = CANDLE_LOAD) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{load.table}").select(*load.columns)
