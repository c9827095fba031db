"""Reports over the daily top-universe snapshots (``market_data``).

Snapshots are appended once or twice a day; ``latest_snapshot_rows`` keeps the
latest run's row per pair and processing date, and the share and universe
reports build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.expressions import notional
from candela.operators.history import DEDUPE_HISTORY_SQL

SNAPSHOT_COLUMNS = ["id", "base_currency", "quote_currency", "display_name", "status", "volume_30d", "price",
                    "rank", "ingestion_timestamp", "partition_date"]


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One row per ``(partition_date, id)`` from the latest ingested run.

    Ties go to the smaller rank, then the greater price and volume (nulls
    lose); the remaining columns only make the choice deterministic.
    """
    rest = ["base_currency", "quote_currency", "display_name", "status"]
    order = F.struct(F.col("ingestion_timestamp"), (-F.col("rank")).alias("_neg_rank"), F.col("price"),
                     F.col("volume_30d"), *[F.col(c) for c in rest])
    cols = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "partition_date")]
    pick = F.max_by(F.struct(*cols), order).alias("_r")
    return (snapshots.filter(F.col("partition_date").isNotNull())
            .groupBy("partition_date", "id").agg(pick)
            .select("partition_date", "id", *[F.col(f"_r.{c}").alias(c) for c in
                                              ["base_currency", "quote_currency", "display_name", "status",
                                               "volume_30d", "price", "rank", "ingestion_timestamp"]]))


LATEST_SNAPSHOT_ROWS_SQL = """
SELECT partition_date, id, base_currency, quote_currency, display_name, status, volume_30d, price, rank,
       ingestion_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_date, id
      ORDER BY ingestion_timestamp DESC NULLS LAST, rank ASC NULLS LAST, price DESC NULLS LAST,
               volume_30d DESC NULLS LAST) AS rn
  FROM market_snapshots WHERE partition_date IS NOT NULL)
WHERE rn = 1
"""


def latest_volume_share(latest_rows: DataFrame) -> DataFrame:
    """Each pair's share of traded value in the most recent snapshot date."""
    last_date = latest_rows.agg(F.max("partition_date")).scalar()
    rows = (latest_rows.filter(F.col("partition_date") == last_date)
            .withColumn("notional", notional("volume_30d", "price")))
    total = rows.agg(F.sum("notional")).scalar()
    return rows.select("id", "rank", "volume_30d", "price", "notional",
                       F.when(total != 0, F.try_divide(F.col("notional"), total)).alias("volume_share"))


LATEST_VOLUME_SHARE_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_ROWS_SQL}),
r AS (SELECT *, coalesce(volume_30d, 0) * coalesce(price, 0) AS notional FROM l
      WHERE partition_date = (SELECT max(partition_date) FROM l))
SELECT id, rank, volume_30d, price, notional, notional / nullif(sum(notional) OVER (), 0) AS volume_share FROM r
"""


def volume_share_history(latest_rows: DataFrame) -> DataFrame:
    """Share of traded value of each pair within every snapshot date."""
    rows = latest_rows.withColumn("notional", notional("volume_30d", "price"))
    totals = rows.groupBy("partition_date").agg(F.sum("notional").alias("_total"), F.max("notional").alias("_top"))
    return (rows.join(totals, "partition_date", "inner")
            .select("partition_date", "id", "notional",
                    F.when(F.col("_total") != 0, F.try_divide(F.col("notional"), F.col("_total"))).alias("volume_share"),
                    F.when(F.col("_total") != 0, F.try_divide(F.col("_top"), F.col("_total"))).alias("top_share")))


VOLUME_SHARE_HISTORY_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_ROWS_SQL}),
r AS (SELECT *, coalesce(volume_30d, 0) * coalesce(price, 0) AS notional FROM l),
s AS (SELECT *, notional / nullif(sum(notional) OVER (PARTITION BY partition_date), 0) AS volume_share FROM r)
SELECT partition_date, id, notional, volume_share, max(volume_share) OVER (PARTITION BY partition_date) AS top_share
FROM s
"""


def universe_changes(snapshots: DataFrame) -> DataFrame:
    """Pairs entering or leaving the universe between consecutive snapshot dates."""
    members = (snapshots.filter(F.col("partition_date").isNotNull())
               .select("partition_date", "id").distinct())
    dates = members.select("partition_date").distinct()
    # One row per snapshot date: the ordering window covers a calendar, not the data.
    steps = dates.withColumn("prev_date", F.lag("partition_date").over(Window.orderBy("partition_date"))) \
                 .filter(F.col("prev_date").isNotNull())
    cur = members.join(steps, "partition_date", "inner")
    before = members.select(F.col("partition_date").alias("prev_date"), "id")
    entered = (cur.join(before, ["prev_date", "id"], "left_anti")
               .select("partition_date", "id", F.lit("entered").alias("change"), "prev_date"))
    prev_members = members.withColumnRenamed("partition_date", "prev_date").join(steps, "prev_date", "inner")
    left = (prev_members.join(members, ["partition_date", "id"], "left_anti")
            .select("partition_date", "id", F.lit("left").alias("change"), "prev_date"))
    return entered.unionByName(left)


UNIVERSE_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT partition_date, id FROM market_snapshots WHERE partition_date IS NOT NULL),
d AS (SELECT partition_date, lag(partition_date) OVER (ORDER BY partition_date) AS prev_date
      FROM (SELECT DISTINCT partition_date FROM m)),
s AS (SELECT * FROM d WHERE prev_date IS NOT NULL)
SELECT s.partition_date, m.id, 'entered' AS change, s.prev_date
FROM s JOIN m ON m.partition_date = s.partition_date
WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.partition_date = s.prev_date AND m2.id = m.id)
UNION ALL
SELECT s.partition_date, m.id, 'left' AS change, s.prev_date
FROM s JOIN m ON m.partition_date = s.prev_date
WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.partition_date = s.partition_date AND m2.id = m.id)
"""


def rank_tenure(snapshots: DataFrame) -> DataFrame:
    """How many days, when, and how high each pair ranked."""
    return snapshots.groupBy("id").agg(
        F.count_distinct("partition_date").alias("snapshot_days"),
        F.min("partition_date").alias("first_date"),
        F.max("partition_date").alias("last_date"),
        F.min("rank").alias("best_rank"),
        F.count_distinct(F.when(F.col("rank") == 1, F.col("partition_date"))).alias("days_at_top"))


RANK_TENURE_SQL = """
SELECT id, count(DISTINCT partition_date) AS snapshot_days, min(partition_date) AS first_date,
       max(partition_date) AS last_date, min(rank) AS best_rank,
       count(DISTINCT partition_date) FILTER (WHERE rank = 1) AS days_at_top
FROM market_snapshots GROUP BY id
"""


def _priced_snapshots(latest_rows: DataFrame) -> DataFrame:
    return (latest_rows.filter(F.col("price").isNotNull() & F.col("ingestion_timestamp").isNotNull())
            .withColumn("candle_timestamp",
                        F.date_trunc("hour", F.col("ingestion_timestamp")) - F.expr("INTERVAL 1 HOUR"))
            .select("partition_date", "id", "price", "candle_timestamp"))


def snapshot_candle_keys(latest_rows: DataFrame) -> DataFrame:
    """Distinct ``(id, timestamp)`` candle hours that snapshot prices are compared with."""
    return _priced_snapshots(latest_rows).select("id", F.col("candle_timestamp").alias("timestamp")).distinct()


def price_consistency(latest_rows: DataFrame, candles: DataFrame) -> DataFrame:
    """Snapshot price against the close of the last completed hour before it."""
    snaps = _priced_snapshots(latest_rows)
    closes = (candles.filter(F.col("close").isNotNull())
              .select("id", F.col("timestamp").alias("candle_timestamp"), F.col("close").alias("candle_close")))
    return (snaps.join(closes, ["id", "candle_timestamp"], "inner")
            .select("partition_date", "id", "price", "candle_timestamp", "candle_close",
                    (F.try_divide(F.col("price"), F.col("candle_close")) - F.lit(1.0)).alias("rel_diff")))


def missing_history(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Latest universe members and how far their candle history lags behind."""
    last_date = snapshots.agg(F.max("partition_date")).scalar()
    universe = snapshots.filter(F.col("partition_date") == last_date).select("id").distinct()
    newest = history.agg(F.max("timestamp")).scalar()
    last = (history.filter(F.col("close").isNotNull()).groupBy("id")
            .agg(F.max("timestamp").alias("last_candle")))
    hours = F.floor((F.unix_micros(newest) - F.unix_micros(F.col("last_candle"))) / F.lit(3_600_000_000)).cast("bigint")
    return (universe.join(last, "id", "left")
            .select("id", "last_candle", F.when(F.col("last_candle").isNotNull(), hours).alias("hours_behind")))


MISSING_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT id FROM market_snapshots
           WHERE partition_date = (SELECT max(partition_date) FROM market_snapshots)),
l AS (SELECT id, max(timestamp) AS last_candle FROM candle_history WHERE close IS NOT NULL GROUP BY id)
SELECT u.id, l.last_candle,
       CAST(floor((epoch_us((SELECT max(timestamp) FROM candle_history)) - epoch_us(l.last_candle)) / 3600000000) AS BIGINT) AS hours_behind
FROM u LEFT JOIN l ON u.id = l.id
"""


PRICE_CONSISTENCY_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_ROWS_SQL}), s AS ({DEDUPE_HISTORY_SQL}),
p AS (SELECT partition_date, id, price,
             timezone('UTC', date_trunc('hour', timezone('UTC', ingestion_timestamp)) - INTERVAL 1 HOUR) AS candle_timestamp
      FROM l WHERE price IS NOT NULL AND ingestion_timestamp IS NOT NULL)
SELECT p.partition_date, p.id, p.price, p.candle_timestamp, s.close AS candle_close,
       p.price / nullif(s.close, 0) - 1 AS rel_diff
FROM p JOIN s ON s.id = p.id AND s.timestamp = p.candle_timestamp
WHERE s.close IS NOT NULL
"""


def snapshot_rank_moves(latest_rows: DataFrame) -> DataFrame:
    """Per pair and snapshot date: its rank, and the change against the
    previous snapshot date on which it appeared (positive means it climbed).

    The ordering window is per pair over its snapshot dates, a calendar-sized
    partition.
    """
    w = Window.partitionBy("id").orderBy("partition_date")
    return (latest_rows.select("partition_date", "id", "rank")
            .withColumn("prev_date", F.lag("partition_date").over(w))
            .withColumn("prev_rank", F.lag("rank").over(w))
            .withColumn("rank_change", F.col("prev_rank") - F.col("rank")))


SNAPSHOT_RANK_MOVES_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_ROWS_SQL})
SELECT partition_date, id, rank,
       lag(partition_date) OVER (PARTITION BY id ORDER BY partition_date) AS prev_date,
       lag(rank) OVER (PARTITION BY id ORDER BY partition_date) AS prev_rank,
       lag(rank) OVER (PARTITION BY id ORDER BY partition_date) - rank AS rank_change
FROM l
"""
