"""Snapshot reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import snapshots as SN
from candela.operators.history import dedupe_history
from candela.sources.tables import CANDLE_HISTORY, MARKET_SNAPSHOTS, read_table


def latest_snapshot_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.latest_snapshot_rows(read_table(spark, data_dir, MARKET_SNAPSHOTS))


def latest_volume_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.latest_volume_share(latest_snapshot_rows_job(spark, data_dir))


def volume_share_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.volume_share_history(latest_snapshot_rows_job(spark, data_dir))


def universe_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.universe_changes(read_table(spark, data_dir, MARKET_SNAPSHOTS))


def rank_tenure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.rank_tenure(read_table(spark, data_dir, MARKET_SNAPSHOTS))


def price_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot prices against candle closes. Only the candle hours that some
    snapshot asks for are deduplicated: a semi-join with those (pair, hour)
    keys, which adaptive execution broadcasts when small, goes before it."""
    latest = latest_snapshot_rows_job(spark, data_dir)
    wanted = SN.snapshot_candle_keys(latest)
    history = read_table(spark, data_dir, CANDLE_HISTORY).join(wanted, ["id", "timestamp"], "left_semi")
    return SN.price_consistency(latest, dedupe_history(history))


def missing_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.missing_history(read_table(spark, data_dir, MARKET_SNAPSHOTS),
                              read_table(spark, data_dir, CANDLE_HISTORY))


def snapshot_rank_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.snapshot_rank_moves(latest_snapshot_rows_job(spark, data_dir))
