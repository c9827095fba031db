"""Streamed tables against their batch counterparts on the dirty topic dump."""

import os

import pytest
from pyspark.sql import functions as F

from candela.operators import messages as MS
from candela.session import run_folder
from candela.sources.tables import TOPIC_LOG, read_table, table_path
from candela.streaming import batching as B
from candela.streaming import ingest as I
from candela.streaming import stateful as ST
from candela.streaming.sources import file_topic_stream
from tests.conftest import data_root


def as_of():
    return F.lit("2026-07-01").cast("date")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def records(spark, folder):
    return read_table(spark, folder, TOPIC_LOG)


def stream(spark, folder):
    return file_topic_stream(spark, table_path(folder, TOPIC_LOG))


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_candle_load_equals_batch(spark, folder, records):
    out = run_folder(spark, "test-candle-load")
    loaded = I.ingest_topic(spark, stream(spark, folder), I.CANDLE_LOAD, out, as_of())
    batch = MS.accepted(MS.normalize_candles(records.filter(F.col("topic") == "market-data-historical"), as_of()),
                        MS.CANDLE_TABLE_COLUMNS)
    same_multiset(loaded, batch)
    rejects = I.read_rejects(spark, out, I.CANDLE_LOAD)
    total = records.filter(F.col("topic") == "market-data-historical").count()
    assert loaded.count() + rejects.count() == total
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def test_snapshot_load_equals_batch(spark, folder, records):
    out = run_folder(spark, "test-snapshot-load")
    loaded = I.ingest_topic(spark, stream(spark, folder), I.SNAPSHOT_LOAD, out, as_of())
    batch = MS.accepted(MS.normalize_snapshots(records.filter(F.col("topic") == "market-data"), as_of()),
                        MS.SNAPSHOT_TABLE_COLUMNS)
    same_multiset(loaded, batch)


def test_route_topics_counts(spark, folder, records):
    out = run_folder(spark, "test-route")
    counts = {r.table_name: r for r in I.route_topics(spark, lambda: stream(spark, folder), out, as_of()).collect()}
    for table, topic in [("historical_data", "market-data-historical"), ("market_data", "market-data")]:
        c = counts[table]
        assert c.topic == topic
        assert c.accepted + c.rejected == records.filter(F.col("topic") == topic).count()


def test_rerun_after_drain_adds_nothing(spark, folder):
    out = run_folder(spark, "test-rerun")
    first = I.ingest_topic(spark, stream(spark, folder), I.CANDLE_LOAD, out, as_of()).count()
    again = I.ingest_topic(spark, stream(spark, folder), I.CANDLE_LOAD, out, as_of()).count()
    assert first == again


def test_first_arrivals_equal_batch(spark, folder, records):
    got = ST.stream_dedupe_candles(spark, stream(spark, folder), run_folder(spark, "test-first"), as_of())
    want = ST.first_arrivals(records, as_of())
    same_multiset(got.select(*MS.CANDLE_TABLE_COLUMNS), want.select(*MS.CANDLE_TABLE_COLUMNS))
    assert got.groupBy("id", "timestamp").count().filter("count > 1").count() == 0


def test_latest_close_equals_batch(spark, folder, records):
    got = ST.stream_latest_close(spark, stream(spark, folder), run_folder(spark, "test-latest"), as_of())
    want = ST.latest_closes(records, as_of())
    cols = ["id", "timestamp", "close", "ingestion_timestamp"]
    same_multiset(got.select(*cols), want.select(*cols))


def test_message_counts_equal_batch(spark, folder, records):
    got = ST.stream_message_counts(spark, stream(spark, folder), run_folder(spark, "test-counts"), as_of())
    assert got.agg(F.sum("records")).first()[0] == records.filter(
        F.col("topic").isin("market-data", "market-data-historical")).count()
    daily = (got.groupBy("topic", F.to_date("window_start").alias("day"))
             .agg(F.sum("records").alias("records"), F.sum("accepted").alias("accepted"),
                  F.sum("rejected").alias("rejected")))
    want = MS.ingestion_counts(records, as_of()).select("topic", "day", "records", "accepted", "rejected")
    same_multiset(daily, want)


def test_load_batches_are_bounded(spark, folder, records):
    out = run_folder(spark, "test-batches")
    log = B.load_in_batches(spark, stream(spark, folder), out, as_of(), max_rows=100)
    assert log.agg(F.max("rows")).first()[0] <= 100
    total = records.filter(F.col("topic") == "market-data-historical").count()
    assert log.agg(F.sum("rows")).first()[0] == total
    loaded = B.read_batched_table(spark, out)
    assert loaded.count() == log.agg(F.sum("accepted")).first()[0]


def test_route_registers_tables(spark, folder):
    out = run_folder(spark, "test-route-tables")
    I.route_topics(spark, lambda: stream(spark, folder), out, as_of(), database="route_check")
    same_multiset(spark.table("route_check.historical_data").select(*MS.CANDLE_TABLE_COLUMNS),
                  I.read_loaded(spark, out, I.CANDLE_LOAD))
    same_multiset(spark.table("route_check.market_data").select(*MS.SNAPSHOT_TABLE_COLUMNS),
                  I.read_loaded(spark, out, I.SNAPSHOT_LOAD))
    with pytest.raises(ValueError, match="is kept in"):
        I.route_topics(spark, lambda: stream(spark, folder), run_folder(spark, "elsewhere"), as_of(), database="route_check")


def test_compaction_keeps_the_table(spark, folder):
    out = run_folder(spark, "test-compact")
    cols = ["id", "timestamp", "close", "ingestion_timestamp"]
    before = ST.stream_latest_close(spark, stream(spark, folder), out, as_of())
    path = f"{out}/latest_close"
    upto = ST.compact_upserted(spark, path, ["id"], cols)
    assert upto is not None
    after = ST.read_upserted(spark, path, ["id"], cols)
    same_multiset(before.select(*cols), after.select(*cols))
    assert ST.compact_upserted(spark, path, ["id"], cols) == upto


def test_custom_transform_applies_the_step(spark, folder, records):
    from candela.streaming.jobs import tidy_candles
    out = run_folder(spark, "test-custom")
    loaded = I.ingest_topic(spark, stream(spark, folder), I.CANDLE_LOAD, out, as_of(), transform=tidy_candles)
    batch = tidy_candles(MS.accepted(
        MS.normalize_candles(records.filter(F.col("topic") == "market-data-historical"), as_of()),
        MS.CANDLE_TABLE_COLUMNS)).select(*MS.CANDLE_TABLE_COLUMNS)
    same_multiset(loaded, batch)
    assert loaded.filter(F.col("close").isNull() | (F.col("id") != F.upper(F.trim("id")))).count() == 0


def test_stream_price_index_equals_batch(spark, folder, records):
    from candela.operators import metrics as M
    got = ST.stream_price_index(spark, stream(spark, folder), run_folder(spark, "test-index"), as_of())
    latest = ST.latest_copies(records, as_of()).withColumn("partition_date", F.lit(None).cast("date"))
    want = M.price_index(latest).select("id", "timestamp", "close", "price_index")
    same_multiset(got, want)


def test_late_first_candle_rebases_the_index(spark):
    """Made-up messages in two batches: the second brings an older candle of A, a correction of B and a new pair."""
    batches = [[("A", 200, 50.0), ("A", 300, 100.0), ("B", 100, 10.0), ("B", 200, 20.0)],
               [("A", 100, 25.0), ("B", 200, 30.0), ("C", 100, 0.0), ("B", 300, None)]]
    write = ST.index_batches(path := run_folder(spark, "test-rebase"))
    schema = "id string, timestamp long, close double"
    for number in (0, 1, 1):  # the last batch runs again, as after a lost driver
        write(spark.createDataFrame(batches[number], schema), number)
    got = ST.read_upserted(spark, f"{path}/index", ["id", "timestamp"], ["id", "timestamp", "close", "price_index"])
    assert {tuple(r) for r in got.collect()} == {
        ("A", 100, 25.0, 100.0), ("A", 200, 50.0, 200.0), ("A", 300, 100.0, 400.0),
        ("B", 100, 10.0, 100.0), ("B", 200, 30.0, 300.0), ("B", 300, None, None), ("C", 100, 0.0, None)}


def test_rejects_and_counts_agree(spark, folder, records):
    rejects = MS.quarantine_rejects(records, as_of())
    counts = MS.ingestion_counts(records, as_of())
    total = records.filter(F.col("topic").isin("market-data", "market-data-historical")).count()
    assert counts.agg(F.sum("records")).first()[0] == total
    assert counts.agg(F.sum("rejected")).first()[0] == rejects.count()
    assert counts.filter(F.col("records") != F.col("accepted") + F.col("rejected")).count() == 0
    decoded = records.select("topic", "kafka_partition", "kafka_offset", F.col("value").cast("string").alias("p"))
    joined = rejects.join(decoded, ["topic", "kafka_partition", "kafka_offset"])
    assert joined.count() == rejects.count()
    assert joined.filter(~F.col("payload").eqNullSafe(F.col("p"))).count() == 0
