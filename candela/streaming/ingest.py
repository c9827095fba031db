"""Streaming loads of the two topics into typed, day-partitioned tables.

Each topic feeds its own pair of streaming queries: accepted rows are appended
to the table (partitioned by ``partition_date``) and rejected records, with
their reason, to a rejects table. Both use the Parquet file sink, whose commit
log and the query checkpoint make every micro-batch land exactly once: a
restart resumes after the last committed batch, and a failed write fails the
query without advancing the checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.operators import messages as MS
from candela.operators.universe import HISTORY_TOPIC, MARKET_TOPIC
from candela.sinks.tables import ensure_tables, read_partitioned
from candela.sources.tables import SCHEMAS, CANDLE_HISTORY, MARKET_SNAPSHOTS

#: Tasks that share the rows of one day in a micro-batch, each writing one file.
FILES_PER_DAY = 4
REJECTS_SCHEMA = "topic STRING, kafka_partition BIGINT, kafka_offset BIGINT, payload STRING, reason STRING"


@dataclass(frozen=True)
class TopicLoad:
    """How one topic becomes one table."""

    topic: str
    table: str
    columns: list[str]
    schema: str
    normalize: Callable[[DataFrame, Column], DataFrame]


CANDLE_LOAD = TopicLoad(HISTORY_TOPIC, "historical_data", MS.CANDLE_TABLE_COLUMNS, SCHEMAS[CANDLE_HISTORY],
                        MS.normalize_candles)
SNAPSHOT_LOAD = TopicLoad(MARKET_TOPIC, "market_data", MS.SNAPSHOT_TABLE_COLUMNS, SCHEMAS[MARKET_SNAPSHOTS],
                          MS.normalize_snapshots)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_topic_load(records: DataFrame, load: TopicLoad, out_dir: str, checkpoint_dir: str,
                     as_of: Column | None = None, transform: Callable[[DataFrame], DataFrame] | None = None,
                     trigger: dict | None = None, name: str | None = None) -> list[StreamingQuery]:
    """Start the table and rejects queries of one topic.

    ``transform`` is a caller's ``DataFrame -> DataFrame`` step applied to the
    accepted rows before they are written (a map-and-filter hook). What it
    returns is brought into the table's layout: columns that the table lacks are
    dropped and missing ones are null. Rows are brought together by day first, so
    a micro-batch that spans a year writes a few files per day.
    """
    as_of = F.current_date() if as_of is None else as_of
    normalized = load.normalize(records.filter(F.col("topic") == load.topic), as_of)
    rows = MS.accepted(normalized, load.columns)
    if transform is not None:
        rows = MS.conform_schema(rows.transform(transform), load.schema)
    rows = rows.repartition("partition_date", F.pmod(F.hash("id", *load.columns[1:3]), F.lit(FILES_PER_DAY)))
    label = name or load.table
    table_q = _trigger(rows.writeStream.format("parquet")
                       .partitionBy("partition_date")
                       .option("checkpointLocation", f"{checkpoint_dir}/{load.table}")
                       .queryName(f"{label}_table"), trigger).start(f"{out_dir}/{load.table}")
    reject_q = _trigger(MS.rejected(normalized).writeStream.format("parquet")
                        .option("checkpointLocation", f"{checkpoint_dir}/{load.table}_rejects")
                        .queryName(f"{label}_rejects"), trigger).start(f"{out_dir}/{load.table}_rejects")
    return [table_q, reject_q]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; the first failure is raised."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_loaded(spark: SparkSession, out_dir: str, load: TopicLoad) -> DataFrame:
    return read_partitioned(spark, f"{out_dir}/{load.table}", load.schema, load.columns)


def read_rejects(spark: SparkSession, out_dir: str, load: TopicLoad) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{out_dir}/{load.table}_rejects")


def ingest_topic(spark: SparkSession, records: DataFrame, load: TopicLoad, out_dir: str,
                 as_of: Column | None = None, transform: Callable[[DataFrame], DataFrame] | None = None
                 ) -> DataFrame:
    """Drain the stream into the table and rejects, then return the table."""
    await_all(start_topic_load(records, load, out_dir, f"{out_dir}/_checkpoints", as_of, transform))
    return read_loaded(spark, out_dir, load)


def route_topics(spark: SparkSession, records: Callable[[], DataFrame], out_dir: str,
                 as_of: Column | None = None, database: str | None = "market") -> DataFrame:
    """Load both topics side by side, each with its own queries and checkpoints.

    ``records`` builds a fresh stream for each query. With ``database`` the
    two tables are first registered in the catalog if absent. Returns one row
    per table with the rows appended and the topic's records rejected.
    """
    if database:
        ensure_tables(spark, database, {load.table: (load.schema, f"{out_dir}/{load.table}")
                                        for load in (SNAPSHOT_LOAD, CANDLE_LOAD)})
    queries = []
    for load in (SNAPSHOT_LOAD, CANDLE_LOAD):
        queries += start_topic_load(records(), load, out_dir, f"{out_dir}/_checkpoints", as_of)
    await_all(queries)
    if database:
        for load in (SNAPSHOT_LOAD, CANDLE_LOAD):
            spark.catalog.refreshTable(f"{database}.{load.table}")
    counts = []
    for load in (SNAPSHOT_LOAD, CANDLE_LOAD):
        counts.append((load.table, load.topic, read_loaded(spark, out_dir, load).count(),
                       read_rejects(spark, out_dir, load).count()))
    return spark.createDataFrame(counts, "table_name string, topic string, accepted bigint, rejected bigint")


def ingest_with_restart(spark: SparkSession, records: Callable[[], DataFrame], out_dir: str,
                        as_of: Column, load: TopicLoad = CANDLE_LOAD, poll_seconds: float = 0.05,
                        restarts_after_drain: int = 1) -> DataFrame:
    """Stop the load after its first committed micro-batch, restart it from the
    checkpoint until drained, then restart once more; return the table.

    ``records`` must build a stream that yields several micro-batches (for
    example a file source with ``maxFilesPerTrigger``).
    """
    checkpoints = f"{out_dir}/_checkpoints"
    first = start_topic_load(records(), load, out_dir, checkpoints, as_of)
    while any(q.isActive and q.lastProgress is None for q in first):
        time.sleep(poll_seconds)
    for q in first:
        q.stop()
    for _ in range(1 + restarts_after_drain):
        await_all(start_topic_load(records(), load, out_dir, checkpoints, as_of))
    return read_loaded(spark, out_dir, load)
