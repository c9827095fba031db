"""What the warehouse tables lack and landed responses can give back: candles and days of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.history import candle_gaps
from candela.operators.snapshots import SNAPSHOT_COLUMNS
from candela.sources.landed import CANDLE_ROWS_SQL

REQUEST_DAYS = 7


def _priced_whole_hours(rows: DataFrame) -> DataFrame:
    return rows.filter((F.abs("close") < F.lit(float("inf"))) & (F.col("timestamp") == F.date_trunc("hour", "timestamp")))


def priced_hours(history: DataFrame) -> DataFrame:
    """Distinct ``id, timestamp`` of the whole hours that some row of the table gives a finite close."""
    return _priced_whole_hours(history).select("id", "timestamp").distinct()


def landed_closes(hours: DataFrame, landed: DataFrame) -> DataFrame:
    """``id, timestamp, close`` of landed hourly candles missing from ``hours`` between a pair's first and last one.

    Of several fetches of an hour the latest counts, then the greatest close.
    """
    best = F.max(F.struct("fetched_at", "close")).alias("_best")
    closes = (_priced_whole_hours(landed.filter(F.col("granularity_seconds") == 3600))
              .groupBy("id", "timestamp").agg(best).select("id", "timestamp", "_best.close"))
    span = hours.groupBy("id").agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return (closes.join(hours, ["id", "timestamp"], "left_anti").join(span, "id", "inner")
            .filter(F.col("timestamp").between(F.col("_first"), F.col("_last"))).select("id", "timestamp", "close"))


def open_requests(hours: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``id, request_start, request_end`` of the ranges between a pair's ``hours``, cut every seven days from their start."""
    hour, week = F.make_dt_interval(hours=F.lit(1)), F.make_dt_interval(days=F.lit(REQUEST_DAYS))
    starts = F.sequence(F.col("gap_start") + hour, F.col("gap_end") - hour, week)
    return (candle_gaps(hours, bucket_seconds).select("id", "gap_end", F.explode(starts).alias("request_start"))
            .select("id", "request_start", F.least(F.col("request_start") + week, F.col("gap_end")).alias("request_end")))


def missing_candles(found: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per missing hour: with its landed close, or with the request that covers it."""
    last = F.col("request_end") - F.make_dt_interval(hours=F.lit(1))
    asked = F.sequence(F.col("request_start"), last, F.make_dt_interval(hours=F.lit(1)))  # at most a week of hours
    nothing = F.lit(None).cast("timestamp")
    return (found.withColumn("request_start", nothing).withColumn("request_end", nothing)
            .unionByName(requests.select("id", F.explode(asked).alias("timestamp"), F.lit(None).cast("double").alias("close"),
                                         "request_start", "request_end")))


FILL_HISTORY_SQL = f"""
WITH h AS (SELECT DISTINCT id, timestamp FROM candle_history
           WHERE isfinite(close) AND epoch_us(timestamp) % 3600000000 = 0),
s AS (SELECT id, min(timestamp) AS first, max(timestamp) AS last FROM h GROUP BY id),
m AS (SELECT id, timestamp FROM (SELECT id, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS timestamp FROM s)
      ANTI JOIN h USING (id, timestamp)),
l AS (SELECT id, timestamp, close FROM ({CANDLE_ROWS_SQL}) WHERE granularity_seconds = 3600 AND isfinite(close)
      QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY fetched_at DESC, close DESC) = 1),
j AS (SELECT m.id, m.timestamp, l.close FROM m LEFT JOIN l ON l.id = m.id AND l.timestamp = m.timestamp),
r AS (SELECT *, epoch_us(timestamp) // 3600000000 - row_number() OVER (PARTITION BY id, close IS NULL ORDER BY timestamp) AS run FROM j),
n AS (SELECT *, (row_number() OVER (PARTITION BY id, close IS NULL, run ORDER BY timestamp) - 1) // 168 AS week FROM r)
SELECT id, timestamp, close,
       CASE WHEN close IS NULL THEN min(timestamp) OVER w END AS request_start,
       CASE WHEN close IS NULL THEN max(timestamp) OVER w + INTERVAL 1 HOUR END AS request_end
FROM n WINDOW w AS (PARTITION BY id, close IS NULL, run, week)
"""


def run_dates(snapshots: DataFrame) -> DataFrame:
    """Distinct ``snapshot_date`` on which the table's runs took place.

    That is the UTC date of the ingestion, since stored partition dates can be a
    day off; rows without one count for their partition date.
    """
    return (snapshots.select(F.coalesce(F.to_date("ingestion_timestamp"), "partition_date").alias("snapshot_date"))
            .filter(F.col("snapshot_date").isNotNull()).distinct())


def missing_snapshots(snapshots: DataFrame, ranked: DataFrame) -> DataFrame:
    """Snapshot rows for the ranked days on which the table has no run; the ingestion time stays null."""
    return (ranked.join(run_dates(snapshots), "snapshot_date", "left_anti")
            .withColumn("ingestion_timestamp", F.lit(None).cast("timestamp"))
            .withColumnRenamed("snapshot_date", "partition_date").select(*SNAPSHOT_COLUMNS))


def restore_snapshots_sql(ranked_sql: str) -> str:
    same = ", ".join(SNAPSHOT_COLUMNS[:8])
    return f"""
WITH u AS ({ranked_sql}),
d AS (SELECT DISTINCT coalesce(CAST(timezone('UTC', ingestion_timestamp) AS DATE), partition_date) AS snapshot_date FROM market_snapshots)
SELECT {same}, ingestion_timestamp, partition_date, false AS restored FROM market_snapshots
UNION ALL
SELECT {same}, NULL, snapshot_date, true FROM u WHERE snapshot_date NOT IN (SELECT snapshot_date FROM d WHERE snapshot_date IS NOT NULL)
"""
