"""Batch reports over a dump of the two message topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import messages as MS
from candela.sources.tables import TOPIC_LOG, read_table


def _as_of(as_of) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def quarantine_rejects_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return MS.quarantine_rejects(read_table(spark, data_dir, TOPIC_LOG), _as_of(as_of))


def ingestion_counts_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return MS.ingestion_counts(read_table(spark, data_dir, TOPIC_LOG), _as_of(as_of))


def approx_distinct_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.approx_distinct_keys(read_table(spark, data_dir, TOPIC_LOG))
