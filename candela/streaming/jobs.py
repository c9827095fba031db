"""Streaming jobs over a folder of tables, reading the topic dump as a stream.

Each job drains the stream into the folder ``target`` and returns what the
folder holds. A second call with the same target resumes where the first one
stopped. Without a target the job starts in a fresh folder under the checkpoint
root. With ``servers`` the records come from those Kafka brokers instead of the
topic dump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.universe import HISTORY_TOPIC, MARKET_TOPIC
from candela.session import run_folder
from candela.sources.tables import CANDLE_HISTORY, TOPIC_LOG, read_table, table_path
from candela.streaming import alerts as AL
from candela.streaming import batching as B
from candela.streaming import extend as EX
from candela.streaming import ingest as I
from candela.streaming import stateful as ST
from candela.streaming.sources import file_topic_stream, kafka_topic_stream


def _as_of(as_of) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _records(spark: SparkSession, data_dir: str, servers: str | None) -> DataFrame:
    if servers:
        return kafka_topic_stream(spark, servers, [MARKET_TOPIC, HISTORY_TOPIC])
    return file_topic_stream(spark, table_path(data_dir, TOPIC_LOG))


def ingest_candle_topic_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                            servers: str | None = None) -> DataFrame:
    return I.ingest_topic(spark, _records(spark, data_dir, servers), I.CANDLE_LOAD, target or run_folder(spark, "candle-load"),
                          _as_of(as_of))


def ingest_snapshot_topic_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                              servers: str | None = None) -> DataFrame:
    return I.ingest_topic(spark, _records(spark, data_dir, servers), I.SNAPSHOT_LOAD, target or run_folder(spark, "snapshot-load"),
                          _as_of(as_of))


def route_topics_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                     servers: str | None = None) -> DataFrame:
    """Load both topics side by side and register their tables.

    The tables of a lasting target belong to the database ``market``, those of a
    fresh folder to a database named after it.
    """
    out = target or run_folder(spark, "topic-loads")
    database = "market" if target else f"market_{out.rsplit('-', 1)[-1]}"
    return I.route_topics(spark, lambda: _records(spark, data_dir, servers), out, _as_of(as_of), database)


def stream_dedupe_candles_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                              servers: str | None = None) -> DataFrame:
    return ST.stream_dedupe_candles(spark, _records(spark, data_dir, servers), target or run_folder(spark, "first-candles"),
                                    _as_of(as_of))


def stream_latest_close_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                            servers: str | None = None) -> DataFrame:
    return ST.stream_latest_close(spark, _records(spark, data_dir, servers), target or run_folder(spark, "latest-close"),
                                  _as_of(as_of))


def stream_price_index_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                           servers: str | None = None) -> DataFrame:
    return ST.stream_price_index(spark, _records(spark, data_dir, servers), target or run_folder(spark, "price-index"),
                                 _as_of(as_of))


def stream_message_counts_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                              servers: str | None = None) -> DataFrame:
    return ST.stream_message_counts(spark, _records(spark, data_dir, servers), target or run_folder(spark, "message-counts"),
                                    _as_of(as_of))


def stream_price_alerts_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                            servers: str | None = None, threshold: float = 0.03) -> DataFrame:
    return AL.stream_price_alerts(spark, _records(spark, data_dir, servers), target or run_folder(spark, "price-alerts"),
                                  _as_of(as_of), threshold)


def extend_history_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                       servers: str | None = None, new_fields: tuple[str, ...] = ("source",)) -> DataFrame:
    """Load the candle topic into the warehouse table, with the message fields that the caller allows as new columns."""
    return EX.extend_history(spark, read_table(spark, data_dir, CANDLE_HISTORY), _records(spark, data_dir, servers),
                             target or run_folder(spark, "extended-history"), _as_of(as_of), new_fields)


def load_batches_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                     servers: str | None = None) -> DataFrame:
    return B.load_in_batches(spark, _records(spark, data_dir, servers), target or run_folder(spark, "batched-load"), _as_of(as_of))


def tidy_candles(rows: DataFrame) -> DataFrame:
    """Example caller step: canonical pair ids and only candles with a close."""
    return (rows.withColumn("id", F.upper(F.trim(F.col("id"))))
            .filter(F.col("close").isNotNull() & ~F.isnan("close")))


def custom_transform_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None,
                         servers: str | None = None) -> DataFrame:
    """Candle load with a caller-supplied step between normalising and writing."""
    return I.ingest_topic(spark, _records(spark, data_dir, servers), I.CANDLE_LOAD, target or run_folder(spark, "custom-load"),
                          _as_of(as_of), transform=tidy_candles)
