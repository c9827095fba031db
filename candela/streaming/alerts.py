"""Price alerts from the candle stream: sharp moves between two consecutive hours of a pair.

The stream is matched with itself. Each candle is sent to two keys, its own hour
and the next one, where it is the earlier price; keyed state holds the first
arrival of either side. So the two candles may come in any order and however far
apart, and no join with a lateness limit is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import messages as MS
from candela.operators.universe import HISTORY_TOPIC
from candela.sinks.tables import read_if_written
from candela.streaming.ingest import await_all
from candela.streaming.stateful import read_upserted, start_upsert_view, upsert_batches

KEYS = ["id", "timestamp"]
COLUMNS = [*KEYS, "previous_close", "close", "move", "detected_at"]


def hourly_moves(records: DataFrame, as_of: Column) -> DataFrame:
    """Per pair and hour with a candle in the hour before: both first-arrived closes and the relative ``move``.

    Only closes that are finite and above 0 count. The first arrival is that
    of the smallest Kafka time, then partition, then offset.
    """
    n = MS.normalize_candles(records.filter(F.col("topic") == HISTORY_TOPIC), as_of)
    priced = n.filter(F.col("reason").isNull() & (F.col("close") > 0) & (F.col("close") < F.lit(float("inf"))))
    sides = F.array(F.struct(F.col("timestamp").alias("hour"), F.lit(True).alias("own")),
                    F.struct((F.col("timestamp") + F.make_dt_interval(hours=F.lit(1))).alias("hour"), F.lit(False).alias("own")))
    arrival = F.struct("kafka_timestamp", "kafka_partition", "kafka_offset", "close")
    firsts = (priced.withColumn("_side", F.explode(sides)).groupBy("id", F.col("_side.hour").alias("timestamp"))
              .agg(F.min(F.when(F.col("_side.own"), arrival)).alias("_now"), F.min(F.when(~F.col("_side.own"), arrival)).alias("_before")))
    return (firsts.filter(F.col("_now").isNotNull() & F.col("_before").isNotNull())
            .select(*KEYS, F.col("_before.close").alias("previous_close"), F.col("_now.close").alias("close"),
                    (F.col("_now.close") / F.col("_before.close") - F.lit(1.0)).alias("move"),
                    F.greatest("_now.kafka_timestamp", "_before.kafka_timestamp").alias("detected_at")))


def alert_batches(path: str, threshold: float) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of the moves that reach the threshold.

    Kafka partitions are read side by side, so an earlier arrival can turn up in
    a later batch and take an alert back; hours that had one are written again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        raised = F.abs("move") >= threshold
        rows = batch.filter(raised)
        if batch_id and read_if_written(batch.sparkSession, f"{path}/batches") is not None:
            known = read_upserted(batch.sparkSession, path, KEYS, COLUMNS, before=batch_id).select(*KEYS)
            rows = rows.unionByName(batch.filter(~raised).join(known, KEYS, "left_semi"))
        upsert_batches(path)(rows.select(*COLUMNS), batch_id)
    return write


def stream_price_alerts(spark: SparkSession, records: DataFrame, out_dir: str, as_of: Column, threshold: float = 0.03) -> DataFrame:
    """Drain the stream into the alert table and return it: one row per pair and hour that moved by ``threshold`` or more.

    A micro-batch that runs again after a failure replaces its own rows, and a
    restart resumes after the last committed one, so no alert is repeated.
    """
    path = f"{out_dir}/price_alerts"
    await_all([start_upsert_view(spark, hourly_moves(records, as_of), path, f"{out_dir}/_checkpoints/price_alerts",
                                 name="price_alerts", write=alert_batches(path, threshold))])
    return read_upserted(spark, path, KEYS, COLUMNS).filter(F.abs("move") >= threshold)
