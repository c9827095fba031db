"""Table writers and maintenance jobs: round trips, reruns and reported sizes."""

import os

import pytest
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.operators import metrics as M
from candela.plans import maintenance as MT
from candela.session import run_folder
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS, TOPIC_LOG, read_table
from candela.streaming.jobs import ingest_candle_topic_job
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioned_history_round_trip(spark, folder):
    history = read_table(spark, folder, CANDLE_HISTORY)
    path = run_folder(spark, "test-partitioned")
    table = MT.write_partitioned_history(spark, history, path)
    same_multiset(table, history)
    day = history.filter(F.col("partition_date").isNotNull()).select("partition_date").first()[0]
    same_multiset(table.filter(F.col("partition_date") == day), history.filter(F.col("partition_date") == day))
    same_multiset(table.filter(F.col("partition_date").isNull()), history.filter(F.col("partition_date").isNull()))
    again = MT.write_partitioned_history(spark, history.limit(0), path)
    assert again.count() == history.count()


def test_merge_is_idempotent(spark, folder):
    history = read_table(spark, folder, CANDLE_HISTORY)
    records = read_table(spark, folder, TOPIC_LOG)
    as_of = F.lit("2026-07-01").cast("date")
    root = run_folder(spark, "test-merge")
    first = MT.merge_topic_into_history(spark, history, records, as_of, root).persist()
    assert first.groupBy("id", "timestamp").count().filter("count > 1").count() == 0
    second = MT.merge_topic_into_history(spark, first, records, as_of, root)
    same_multiset(first, second)
    assert spark.read.parquet(f"{root}/_commits").count() == 2
    keys = history.select("id", "timestamp").distinct()
    assert keys.join(first, ["id", "timestamp"], "left_anti").count() == 0


def test_merge_keeps_the_newest_copy(spark):
    """Made-up candle that history and topic both hold: the copy ingested last wins, whichever side it is on."""
    history = spark.sql("""SELECT id, timestamp'2024-01-01 00:00:00' AS timestamp, close, ingested AS ingestion_timestamp,
                                  date'2024-01-01' AS partition_date
                           FROM VALUES ('A-B', 1.0D, timestamp'2024-01-02 00:00:00'),
                                       ('C-D', 2.0D, timestamp'2024-01-04 00:00:00') AS t(id, close, ingested)""")
    value = '{"id":"%s","timestamp":1704067200,"close":9,"ingestion_timestamp":"2024-01-03T00:00:00"}'
    records = spark.createDataFrame([("market-data-historical", 0, i, None, None, bytearray((value % name).encode()))
                                     for i, name in enumerate(["A-B", "C-D"])], SCHEMAS[TOPIC_LOG])
    merged = MT.merge_topic_into_history(spark, history, records, F.current_date(), run_folder(spark, "test-newest"))
    assert {r.id: r.close for r in merged.collect()} == {"A-B": 9.0, "C-D": 2.0}


def test_jobs_keep_their_target(spark, folder):
    target = run_folder(spark, "test-target")
    first = MT.merge_topic_into_history_job(spark, folder, "2026-07-01", f"{target}/merged").count()
    os.makedirs(f"{target}/merged/_commits/version=2/_temporary".removeprefix("file:"))  # left by an interrupted commit
    assert MT.merge_topic_into_history_job(spark, folder, "2026-07-01", f"{target}/merged").count() == first
    loaded = ingest_candle_topic_job(spark, folder, "2026-07-01", f"{target}/candles").count()
    assert ingest_candle_topic_job(spark, folder, "2026-07-01", f"{target}/candles").count() == loaded


def test_run_metrics_counts(spark, folder):
    history = read_table(spark, folder, CANDLE_HISTORY)
    out = run_folder(spark, "test-metrics")
    counts = {r.table_name: r.rows for r in MT.run_metrics(spark, history, out).collect()}
    series = H.dedupe_history(history)
    assert counts == {"price_indices": M.price_index(series).count(),
                      "volatility_metrics": M.volatility_metrics(series).count(),
                      "beta_metrics": M.rolling_beta(series).count()}
    for name, rows in counts.items():
        assert spark.read.parquet(f"{out}/{name}").count() == rows
    dry = {r.table_name: r.rows for r in MT.run_metrics(spark, history, None, write=False).collect()}
    assert dry == counts
