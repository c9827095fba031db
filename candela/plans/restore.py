"""Jobs that add to existing tables what they lack and landed responses hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import restore as RS
from candela.operators.history import HISTORY_COLUMNS
from candela.operators.snapshots import SNAPSHOT_COLUMNS
from candela.operators.universe import RANK_COLUMNS
from candela.plans.maintenance import write_partitioned_history
from candela.plans.universe import RANK_UNIVERSE_SQL, ranked_entries
from candela.session import materialize, run_folder
from candela.sinks.tables import read_if_written, read_partitioned, write_partitioned, write_rows
from candela.sources.landed import candle_rows
from candela.sources.tables import (CANDLE_HISTORY, CANDLE_RESPONSES, CATALOG_RESPONSES, MARKET_SNAPSHOTS, SCHEMAS,
                                    read_table)

RESTORE_SNAPSHOTS_SQL = RS.restore_snapshots_sql(RANK_UNIVERSE_SQL)


def fill_history(spark: SparkSession, path: str, responses: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Close the holes of the candle table in ``path`` with landed candles.

    Found candles are appended, stamped with ``as_of`` (by default now). The ranges that
    nothing landed for go to ``<path>_requests``. Returns one row per hour that was
    missing. A second run finds those candles in the table, so it appends
    nothing and requests the same.
    """
    history = read_partitioned(spark, path, SCHEMAS[CANDLE_HISTORY], HISTORY_COLUMNS)
    hours = materialize(RS.priced_hours(history), "priced-hours", sort_by=("id", "timestamp"))
    found = materialize(RS.landed_closes(hours, candle_rows(responses)), "found-candles")
    requests = materialize(RS.open_requests(hours.unionByName(found.select("id", "timestamp"))), "candle-requests")
    write_rows(requests, f"{path}_requests")
    stamp = F.current_timestamp() if as_of is None else as_of
    if not found.isEmpty():
        write_partitioned(found.withColumn("ingestion_timestamp", stamp).withColumn("partition_date", F.to_date("timestamp")), path)
    return RS.missing_candles(found, requests)


def fill_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fill the candle table in ``target``; one that isn't there yet starts as a copy of the candle history."""
    path = target or run_folder(spark, "filled-history")
    if read_if_written(spark, path) is None:
        write_partitioned_history(spark, read_table(spark, data_dir, CANDLE_HISTORY), path)
    return fill_history(spark, path, read_table(spark, data_dir, CANDLE_RESPONSES))


def restore_snapshots(spark: SparkSession, path: str, ranked: DataFrame, fetched: DataFrame) -> DataFrame:
    """Append the ranked universe of days without a run to the snapshot table in ``path``.

    Returns the table, with ``restored`` true for what this run added. Every day
    between the first and last known one that had no run is listed in
    ``<path>_missing_days``, with whether it could be restored. ``fetched`` holds the
    ``snapshot_date`` of catalog fetches, failed ones included.
    """
    table = read_partitioned(spark, path, SCHEMAS[MARKET_SNAPSHOTS], SNAPSHOT_COLUMNS)
    held = materialize(RS.run_dates(table), "snapshot-days")
    before = materialize(table, "snapshot-rows")
    added = materialize(RS.missing_snapshots(before, ranked), "restored-snapshots")
    restored = added.select(F.col("partition_date").alias("snapshot_date")).distinct().withColumn("restored", F.lit(True))
    span = held.unionByName(fetched.select("snapshot_date")).agg(F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("snapshot_date"))
    write_rows(days.join(held, "snapshot_date", "left_anti").join(restored, "snapshot_date", "left").fillna(False, ["restored"]),
               f"{path}_missing_days")
    if not added.isEmpty():
        write_partitioned(added, path)
    return before.withColumn("restored", F.lit(False)).unionByName(added.withColumn("restored", F.lit(True)))


def restore_snapshots_job(spark: SparkSession, data_dir: str, target: str | None = None, limit: int = 20,
                          quote: str | None = "USD") -> DataFrame:
    """Restore the snapshot table in ``target``; one that isn't there yet starts as a copy of the market snapshots."""
    path = target or run_folder(spark, "restored-market-data")
    if read_if_written(spark, path) is None:
        snapshots = read_table(spark, data_dir, MARKET_SNAPSHOTS)
        if snapshots.isEmpty():
            snapshots.write.parquet(path)
        else:
            write_partitioned(snapshots, path)
    ranked = ranked_entries(spark, data_dir, limit, quote).select(*RANK_COLUMNS)
    return restore_snapshots(spark, path, ranked, read_table(spark, data_dir, CATALOG_RESPONSES))
