"""Stateful streaming views over the candle topic.

Each view is a streaming aggregation in update mode: Spark keeps one state row
per key (partial aggregation before the shuffle keeps a busy key cheap) and
emits a key again only when its value changes. No watermark is set, because
these views must accept records however late they arrive.

The sink is an upserted table: every micro-batch writes its changed keys to
its own batch folder, replacing that folder if the batch is re-run after a
failure, and readers take each key's row from the newest batch. Re-running a
batch therefore never leaves a second copy of a key. ``compact_upserted``
writes the current table as a base covering all batches so far, after which
reads start from that base and only the newer batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import messages as MS
from candela.operators.universe import HISTORY_TOPIC
from candela.session import materialize
from candela.sinks.tables import read_if_written
from candela.streaming.ingest import await_all

BATCH = "_batch"
BASE = "_upto"
#: Micro-batches between two compactions of a table that a view reads back while it runs.
COMPACT_EVERY = 50
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _candles(records: DataFrame, as_of: Column) -> DataFrame:
    n = MS.normalize_candles(records.filter(F.col("topic") == HISTORY_TOPIC), as_of)
    return n.filter(F.col("reason").isNull())


def upsert_batches(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that stores each batch's changed keys idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batches/{BATCH}={batch_id}")
    return write


def _newest_base(spark: SparkSession, path: str) -> int | None:
    bases = read_if_written(spark, f"{path}/bases")
    return None if bases is None else bases.agg(F.max(BASE)).first()[0]


def read_upserted(spark: SparkSession, path: str, keys: list[str], columns: list[str], before: int | None = None) -> DataFrame:
    """Current table of an upserted folder: each key's row from its newest batch, or the newest one ``before`` a batch.

    When a compacted base exists, only the newest base and the batches after
    it are read, so reads stay bounded however long the stream has run.
    """
    rest = [c for c in columns if c not in keys]
    rows = spark.read.parquet(f"{path}/batches")
    if before is not None:
        rows = rows.filter(F.col(BATCH) < before)
    upto = _newest_base(spark, path)
    if upto is not None:
        base = (spark.read.parquet(f"{path}/bases").filter(F.col(BASE) == upto)
                .select(*columns, F.col(BASE).alias(BATCH)))
        rows = base.unionByName(rows.filter(F.col(BATCH) > upto).select(*columns, BATCH))
    newest = F.max_by(F.struct(*rest), F.col(BATCH)).alias("_r")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def compact_upserted(spark: SparkSession, path: str, keys: list[str], columns: list[str], before: int | None = None) -> int:
    """Write the current table as a new base, covering every batch so far, or those ``before`` a batch still at work.

    Earlier bases and batches stay where they are (nothing is deleted); later
    reads start from the new base. Returns the last batch the base covers.
    Compacting again with no new batch writes nothing.
    """
    batches = spark.read.parquet(f"{path}/batches")
    upto = (batches if before is None else batches.filter(F.col(BATCH) < before)).agg(F.max(BATCH)).first()[0]
    if upto is None or upto == _newest_base(spark, path):
        return upto
    current = read_upserted(spark, path, keys, columns, before)
    current.write.mode("overwrite").parquet(f"{path}/bases/{BASE}={upto}")
    return upto


def start_upsert_view(spark: SparkSession, aggregated: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None, name: str | None = None,
                      write: Callable[[DataFrame, int], None] | None = None):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(write or upsert_batches(path))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def first_arrivals(records: DataFrame, as_of: Column) -> DataFrame:
    """Per pair and hour, the accepted candle that arrived first (Kafka time,
    then partition, then offset)."""
    c = _candles(records, as_of)
    first = F.min(F.struct("kafka_timestamp", "kafka_partition", "kafka_offset", "close",
                           "ingestion_timestamp", "partition_date")).alias("_r")
    return c.groupBy("id", "timestamp").agg(first).select(
        "id", "timestamp", "_r.close", "_r.ingestion_timestamp", "_r.partition_date")


def latest_closes(records: DataFrame, as_of: Column) -> DataFrame:
    """Per pair, the newest candle with a real close; a late older candle never
    replaces a newer one."""
    c = _candles(records, as_of).filter(F.col("close").isNotNull() & ~F.isnan("close"))
    last = F.max(F.struct("timestamp", "ingestion_timestamp", "kafka_timestamp", "kafka_partition",
                          "kafka_offset", "close")).alias("_r")
    return c.groupBy("id").agg(last).select("id", "_r.timestamp", "_r.close", "_r.ingestion_timestamp")


def latest_copies(records: DataFrame, as_of: Column) -> DataFrame:
    """Per pair and hour, the most recently ingested copy of the candle."""
    c = _candles(records, as_of)
    last = F.max(F.struct("ingestion_timestamp", "kafka_timestamp", "kafka_partition", "kafka_offset",
                          "close")).alias("_r")
    return c.groupBy("id", "timestamp").agg(last).select("id", "timestamp", "_r.close")


def hourly_message_counts(records: DataFrame, as_of: Column) -> DataFrame:
    """Records, accepted and rejected per topic and hour of Kafka time."""
    n = MS.normalize_topic_records(records, as_of)
    return (n.groupBy("topic", F.window("kafka_timestamp", "1 hour").alias("_w"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected"))
            .select("topic", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "records", "accepted", "rejected"))


def run_view(spark: SparkSession, aggregated: DataFrame, out_dir: str, keys: list[str], columns: list[str],
             name: str) -> DataFrame:
    """Drain one upserted view and return its current table."""
    path = f"{out_dir}/{name}"
    await_all([start_upsert_view(spark, aggregated, path, f"{out_dir}/_checkpoints/{name}", name=name)])
    return read_upserted(spark, path, keys, columns)


def stream_dedupe_candles(spark: SparkSession, records: DataFrame, out_dir: str, as_of: Column) -> DataFrame:
    return run_view(spark, first_arrivals(records, as_of), out_dir, ["id", "timestamp"],
                    MS.CANDLE_TABLE_COLUMNS, "first_candles")


def stream_latest_close(spark: SparkSession, records: DataFrame, out_dir: str, as_of: Column) -> DataFrame:
    return run_view(spark, latest_closes(records, as_of), out_dir, ["id"],
                    ["id", "timestamp", "close", "ingestion_timestamp"], "latest_close")


def index_batches(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that keeps three upserted tables: candles, each
    pair's first candle, and the price index.

    A batch writes the index of its own candles. Only for pairs whose first
    candle it moved or changed are the earlier candles read and indexed again;
    a batch that moves none reads none. Every ``COMPACT_EVERY`` batches the three
    tables are compacted, so such reads stay in proportion to the table.
    """
    candle, first_columns = ["id", "timestamp", "close"], ["id", "timestamp", "base"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % COMPACT_EVERY == 0:
            compact_upserted(spark, f"{path}/candles", ["id", "timestamp"], candle, batch_id)
            compact_upserted(spark, f"{path}/firsts", ["id"], first_columns, batch_id)
            compact_upserted(spark, f"{path}/index", ["id", "timestamp"], [*candle, "price_index"], batch_id)
        upsert_batches(f"{path}/candles")(batch, batch_id)
        changed = spark.read.schema(batch.schema).parquet(f"{path}/candles/batches/{BATCH}={batch_id}")
        first = (changed.groupBy("id").agg(F.min(F.struct("timestamp", "close")).alias("_f"))
                 .select("id", "_f.timestamp", F.col("_f.close").alias("base")))
        if read_if_written(spark, f"{path}/firsts/batches") is not None:
            known = read_upserted(spark, f"{path}/firsts", ["id"], first_columns).select("id", F.col("timestamp").alias("_known"))
            first = (first.join(known, "id", "left")
                     .filter(F.col("_known").isNull() | (F.col("timestamp") <= F.col("_known"))).drop("_known"))
        moved = materialize(first, "moved-firsts")
        upsert_batches(f"{path}/firsts")(moved, batch_id)
        rows = changed.select(*candle)
        if not moved.isEmpty():
            again = read_upserted(spark, f"{path}/candles", ["id", "timestamp"], candle).join(moved, "id", "left_semi")
            rows = rows.join(moved, "id", "left_anti").unionByName(again)
        rows = rows.join(read_upserted(spark, f"{path}/firsts", ["id"], first_columns).select("id", "base"), "id")
        index = F.try_divide(F.col("close"), F.col("base")) * F.lit(100.0)
        upsert_batches(f"{path}/index")(rows.select(*candle, index.alias("price_index")), batch_id)
    return write


def stream_price_index(spark: SparkSession, records: DataFrame, out_dir: str, as_of: Column) -> DataFrame:
    """Price index of the latest copy of every candle, kept current batch by batch.

    A late candle older than a pair's first one becomes its new base.
    """
    path = f"{out_dir}/price_index"
    await_all([start_upsert_view(spark, latest_copies(records, as_of), path, f"{out_dir}/_checkpoints/price_index",
                                 name="price_index", write=index_batches(path))])
    return read_upserted(spark, f"{path}/index", ["id", "timestamp"], ["id", "timestamp", "close", "price_index"])


def stream_message_counts(spark: SparkSession, records: DataFrame, out_dir: str, as_of: Column) -> DataFrame:
    return run_view(spark, hourly_message_counts(records, as_of), out_dir, ["topic", "window_start"],
                    ["topic", "window_start", "window_end", "records", "accepted", "rejected"], "message_counts")
