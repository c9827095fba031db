"""Reconciling landed exchange candles against the loaded history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.history import DEDUPE_HISTORY_SQL
from candela.sources.landed import CANDLE_ROWS_SQL


def reconcile_candles(landed: DataFrame, series: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Hours whose landed close is missing from history or differs from it.

    The landed side keeps, per pair and hour, the latest fetch (ties by the
    greater close). Closes differ when exactly one is null or when they are
    further apart than ``tolerance`` relative to the history close.
    """
    latest = (landed.filter(F.col("timestamp").isNotNull())
              .groupBy("id", "timestamp")
              .agg(F.max(F.struct("fetched_at", "close")).alias("_r"))
              .select("id", "timestamp", F.col("_r.close").alias("landed_close")))
    hist = series.select("id", "timestamp", F.col("close").alias("history_close"), F.lit(True).alias("_present"))
    j = latest.join(hist, ["id", "timestamp"], "left")
    lc, hc = F.col("landed_close"), F.col("history_close")
    differs = ((lc.isNull() != hc.isNull()) |
               (lc.isNotNull() & hc.isNotNull() & (F.abs(lc - hc) > F.lit(tolerance) * F.abs(hc))))
    status = F.when(F.col("_present").isNull(), F.lit("missing")).when(differs, F.lit("different"))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("id", "timestamp", "landed_close", "history_close", "status"))


RECONCILE_CANDLES_SQL = f"""
WITH l AS (SELECT id, timestamp, close AS landed_close FROM (
             SELECT *, row_number() OVER (PARTITION BY id, timestamp
                                          ORDER BY fetched_at DESC, close DESC NULLS LAST) AS rn
             FROM ({CANDLE_ROWS_SQL}) WHERE timestamp IS NOT NULL) WHERE rn = 1),
s AS ({DEDUPE_HISTORY_SQL})
SELECT l.id, l.timestamp, l.landed_close, s.close AS history_close,
       CASE WHEN s.id IS NULL THEN 'missing' ELSE 'different' END AS status
FROM l LEFT JOIN s ON s.id = l.id AND s.timestamp = l.timestamp
WHERE s.id IS NULL
   OR (l.landed_close IS NULL) <> (s.close IS NULL)
   OR (l.landed_close IS NOT NULL AND s.close IS NOT NULL AND abs(l.landed_close - s.close) > 1e-9 * abs(s.close))
"""
