"""Operators over the append-only candle table (``historical_data``).

The loader appends every message it accepts, so the same pair and hour can
appear many times: backfills re-send whole ranges, in-progress candles are sent
inside their own hour with a provisional close, and redelivery repeats rows
exactly. ``dedupe_history`` reduces the table to one row per pair and hour;
every analytic runs on that "candle series".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.expressions import iso_timestamp_text, seconds_between
from candela.operators import series as S

HISTORY_COLUMNS = ["id", "timestamp", "close", "ingestion_timestamp", "partition_date"]


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per ``(id, timestamp)``: the most recently ingested copy.

    Ties on ingestion time go to the greatest close, then the latest partition
    date; nulls rank lowest in each. The choice is a single grouped ``max`` over
    a struct, so duplicates collapse on the map side before the shuffle.
    """
    best = F.max(F.struct("ingestion_timestamp", "close", "partition_date")).alias("_best")
    return (history.select(*HISTORY_COLUMNS)
            .groupBy("id", "timestamp").agg(best)
            .select("id", "timestamp", "_best.close", "_best.ingestion_timestamp", "_best.partition_date"))


DEDUPE_HISTORY_SQL = """
SELECT id, timestamp, close, ingestion_timestamp, partition_date FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id, timestamp
      ORDER BY ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST, partition_date DESC NULLS LAST) AS rn
  FROM candle_history)
WHERE rn = 1
"""


def replay_messages(candles: DataFrame) -> DataFrame:
    """``key, value`` of a message for each candle, as the producer sends them, so that the topic can be filled again.

    A close reads back as the same double; NaN and infinities are bare words, as
    in the original messages. The time is cut to whole seconds. An empty id gives no key.
    """
    sent = F.coalesce(F.concat(F.lit('"'), iso_timestamp_text("ingestion_timestamp"), F.lit('"')), F.lit("null"))
    pair = F.to_json(F.struct("id"), {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"timestamp":'), F.unix_seconds("timestamp"), F.lit(',"close":'), F.coalesce(F.col("close").cast("string"), F.lit("null")),
                     F.lit(',"ingestion_timestamp":'), sent, F.lit(","), F.substring(pair, 2, 1 << 30))
    return candles.select(F.when(F.col("id") != "", F.col("id")).alias("key"), value.alias("value"))


def history_profile(history: DataFrame) -> DataFrame:
    """Per pair: rows, distinct hours, repeats, null and zero closes, time span.

    Rows are shuffled once, by ``(id, timestamp)``: both the count of distinct
    whole rows and the count per hour group on keys that include those two, so
    they run in the same partitions; only per-hour summaries are shuffled
    again, by pair, with partial aggregation first.
    """
    per_row = (history.select(*HISTORY_COLUMNS).repartition("id", "timestamp")
               .groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    per_hour = (per_row.groupBy("id", "timestamp")
                .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
                     F.sum(F.when(F.col("close").isNull(), F.col("_copies")).otherwise(0)).alias("_nulls"),
                     F.sum(F.when(F.col("close") == 0, F.col("_copies")).otherwise(0)).alias("_zeros")))
    return (per_hour.groupBy("id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("hours"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.sum("_nulls").cast("bigint").alias("null_closes"),
        F.sum("_zeros").cast("bigint").alias("zero_closes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp")))


HISTORY_PROFILE_SQL = """
WITH d AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM candle_history) GROUP BY id)
SELECT h.id, count(*) AS rows, count(DISTINCT timestamp) AS hours,
       count(*) - count(DISTINCT timestamp) AS repeated_rows,
       count(*) - max(d.n) AS exact_repeats,
       count(*) FILTER (WHERE close IS NULL) AS null_closes,
       count(*) FILTER (WHERE close = 0) AS zero_closes,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM candle_history h JOIN d ON h.id = d.id
GROUP BY h.id
"""


def candle_gaps(history: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Holes of more than one hour between consecutive distinct timestamps of a pair."""
    # Bucketing first lets the distinct hours be found inside the (pair, bucket)
    # partitions, so the rows are shuffled once.
    hours = (S.bucketed(history.select("id", "timestamp"), ["id"], "timestamp", bucket_seconds)
             .distinct())
    prev = F.lag("timestamp").over(S.local_window(["id"], "timestamp"))
    gaps = (S.with_preceding_rows(hours, ["id"], "timestamp", 1)
            .withColumn("gap_start", prev).filter(~F.col(S.HALO))
            .select("id", "gap_start", F.col("timestamp").alias("gap_end"))
            .filter(F.col("gap_start").isNotNull()))
    secs = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (gaps.filter(secs > 3_600_000_000)
            .withColumn("missing_hours", (F.floor(secs / F.lit(3_600_000_000)) - 1).cast("bigint")))


CANDLE_GAPS_SQL = """
SELECT * FROM (
  SELECT id, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap_start, timestamp AS gap_end,
         CAST(floor(epoch_us(timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp)) / 3600000000) AS BIGINT) - 1 AS missing_hours
  FROM (SELECT DISTINCT id, timestamp FROM candle_history))
WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 1 HOUR
"""


def late_arrivals(history: DataFrame, lateness_seconds: int = 7 * 86400) -> DataFrame:
    """Per pair: how late rows were ingested after their candle started."""
    delay = seconds_between(F.col("ingestion_timestamp"), F.col("timestamp"))
    return history.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(float(lateness_seconds))).alias("late_rows"),
        F.count_if(delay < F.lit(3600.0)).alias("early_rows"),
        (F.max(delay) / F.lit(3600.0)).alias("max_delay_hours"))


LATE_ARRIVALS_SQL = """
SELECT id, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingestion_timestamp) - epoch_us(timestamp) > 7 * 86400 * 1000000::BIGINT) AS late_rows,
       count(*) FILTER (WHERE epoch_us(ingestion_timestamp) - epoch_us(timestamp) < 3600 * 1000000::BIGINT) AS early_rows,
       max(epoch_us(ingestion_timestamp) - epoch_us(timestamp)) / 3600000000.0 AS max_delay_hours
FROM candle_history GROUP BY id
"""


def partition_drift(history: DataFrame) -> DataFrame:
    """Rows filed under a partition date other than the UTC date of their candle."""
    event_date = F.to_date("timestamp")
    return (history.withColumn("event_date", event_date)
            .filter(F.col("partition_date").isNull() | (F.col("partition_date") != F.col("event_date")))
            .groupBy("partition_date", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")))


PARTITION_DRIFT_SQL = """
SELECT partition_date, CAST(timezone('UTC', timestamp) AS DATE) AS event_date, count(*) AS rows, count(DISTINCT id) AS ids
FROM candle_history
WHERE partition_date IS NULL OR partition_date <> CAST(timezone('UTC', timestamp) AS DATE)
GROUP BY 1, 2
"""


def daily_close(candles: DataFrame) -> DataFrame:
    """One close per pair and UTC day: the close of the day's latest non-null candle."""
    last = F.max_by(F.struct("timestamp", "close"),
                    F.when(F.col("close").isNotNull(), F.col("timestamp")))
    return (candles.withColumn("day", F.to_date("timestamp"))
            .groupBy("id", "day")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("candles"),
                 F.count("close").alias("_closes"))
            .filter(F.col("_closes") > 0)
            .select("id", "day", F.col("_last.close").alias("close"),
                    F.col("_last.timestamp").alias("last_timestamp"), "candles"))


DAILY_CLOSE_SQL = f"""
WITH s AS ({DEDUPE_HISTORY_SQL})
SELECT id, CAST(timezone('UTC', timestamp) AS DATE) AS day,
       arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS close,
       max(timestamp) FILTER (WHERE close IS NOT NULL) AS last_timestamp,
       count(*) AS candles
FROM s GROUP BY 1, 2
HAVING count(close) > 0
"""
