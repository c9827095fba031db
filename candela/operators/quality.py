"""Cleaning the candle table: stuck prices, and a split of its rows into usable ones and the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.history import DEDUPE_HISTORY_SQL, HISTORY_COLUMNS

HOUR_MICROS = 3_600_000_000


def _continues(start: Column, close: Column, end_before: Column, close_before: Column) -> Column:
    """Whether a candle or run follows the one before it after an hour, at the same close."""
    return F.coalesce((F.unix_micros(start) - F.unix_micros(end_before) == HOUR_MICROS) & (close == close_before), F.lit(False))


def stale_prices(candles: DataFrame, length: int = 1, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of more than ``length`` consecutive hourly candles whose close never changes.

    Runs are found within time buckets first. Only those that touch the first or
    last candle of their bucket can go on in a neighbour: at most two per
    bucket, which are then joined along the whole pair. A missing hour, a null or
    a NaN close ends a run.
    """
    priced = candles.filter(F.col("close").isNotNull() & ~F.isnan("close")).select("id", "timestamp", "close")
    order = S.local_window(["id"], "timestamp")
    new = ~_continues(F.col("timestamp"), F.col("close"), F.lag("timestamp").over(order), F.lag("close").over(order))
    local = (S.bucketed(priced, ["id"], "timestamp", bucket_seconds).withColumn("_new", new)
             .withColumn("_run", F.sum(F.col("_new").cast("int")).over(order))
             .groupBy("id", S.BUCKET, "_run").agg(F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
                                                  F.count(F.lit(1)).alias("candles"), F.min("close").alias("close")))
    # A run that holds candles of the bucket's first or last hour may go on next door.
    first, last = (S.bucket_of(F.col(c) + F.make_dt_interval(hours=F.lit(h)), bucket_seconds) != F.col(S.BUCKET)
                   for c, h in (("run_start", -1), ("run_end", 1)))
    runs = local.withColumn("_edge", first | last)
    along = Window.partitionBy("id").orderBy("run_start")
    split = ~_continues(F.col("run_start"), F.col("close"), F.lag("run_end").over(along), F.lag("close").over(along))
    joined = (runs.filter("_edge").withColumn("_new", split).withColumn("_run", F.sum(F.col("_new").cast("int")).over(along))
              .groupBy("id", "_run").agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                                         F.sum("candles").alias("candles"), F.min("close").alias("close")))
    columns = ["id", "run_start", "run_end", "candles", "close"]
    return runs.filter("not _edge").select(*columns).unionByName(joined.select(*columns)).filter(F.col("candles") > length)


STALE_PRICES_SQL = f"""
WITH s AS ({DEDUPE_HISTORY_SQL}),
p AS (SELECT id, timestamp, close FROM s WHERE close IS NOT NULL AND NOT isnan(close)),
m AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w = INTERVAL 1 HOUR AND close = lag(close) OVER w, false) AS goes_on
      FROM p WINDOW w AS (PARTITION BY id ORDER BY timestamp)),
r AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY id ORDER BY timestamp) AS run FROM m)
SELECT id, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS candles, min(close) AS close
FROM r GROUP BY id, run HAVING count(*) > 1
"""

NO_PRICE, UNFINISHED, SUPERSEDED = "no price", "unfinished", "superseded"


def repaired_rows(history: DataFrame) -> DataFrame:
    """Every row of the candle table with the ``reason`` why it is set aside, null for those that stay.

    One finished, priced candle stays per pair and hour, the one that the
    deduplication rule prefers among such rows. A null ingestion time counts as
    finished. So an older copy stays where the latest has no price.
    """
    close = F.col("close")
    flaw = (F.when(~F.coalesce((close > 0) & (close < F.lit(float("inf"))), F.lit(False)), NO_PRICE)
            .when(F.unix_micros("ingestion_timestamp") < F.unix_micros("timestamp") + HOUR_MICROS, UNFINISHED))
    best_first = [F.col(c).desc_nulls_last() for c in ("ingestion_timestamp", "close", "partition_date")]
    place = F.row_number().over(Window.partitionBy("id", "timestamp", F.isnull("_flaw")).orderBy(*best_first))
    return (history.select(*HISTORY_COLUMNS).withColumn("_flaw", flaw)
            .withColumn("reason", F.coalesce("_flaw", F.when(place > 1, SUPERSEDED))).drop("_flaw"))


REPAIR_HISTORY_SQL = """
SELECT id, timestamp, close, ingestion_timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS partition_date
FROM candle_history
WHERE close > 0 AND isfinite(close) AND (ingestion_timestamp IS NULL OR ingestion_timestamp >= timestamp + INTERVAL 1 HOUR)
QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY ingestion_timestamp DESC NULLS LAST, close DESC,
                           partition_date DESC NULLS LAST) = 1
"""
