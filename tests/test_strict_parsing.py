"""Malformed input is turned down, and published messages keep every field. All records are made up for the tests."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from candela.functions.expressions import iso_text_to_timestamp, lenient_double, zoneless_text_to_timestamp
from candela.operators.messages import normalize_candles
from candela.operators.universe import HISTORY_TOPIC, candle_messages, snapshot_messages
from candela.plans.maintenance import write_partitioned_history
from candela.sinks.tables import read_committed, replace_table
from candela.sources import landed as L
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS

AS_OF = datetime(2026, 1, 2, 3, 4, 5)


@pytest.mark.parametrize("value, reason", [
    (b'{"id":"A-B","timestamp":1}', None),
    (b'{"id":"A-B","timestamp":1,"close":NaN}', None),
    (b'{"id":"A-B","timestamp":1} trailing', "not a JSON object"),
    (b'{"id":"A-B","timestamp":1} {"id":"A-B","timestamp":1}', "not a JSON object"),
    (b"{'id':'A-B','timestamp':1}", "not a JSON object"),
    (b'{"id":"A-\xff","timestamp":1}', "not a JSON object"),
    (b'[{"id":"A-B","timestamp":1}]', "not a JSON object"),
    (None, "not a JSON object"),
    (b'{"id":"A-B","timestamp":"12:30"}', "bad timestamp"),
    (b'{"id":"A-B","timestamp":"0000-05-01T00:00:00"}', "bad timestamp"),
    (b'{"id":"A-B","timestamp":"10000-05-01T00:00:00"}', "bad timestamp"),
    (b'{"id":"A-B","timestamp":"2024-05-01T00:00:00"}', None),
])
def test_candle_message_reasons(spark, value, reason):
    rows = spark.createDataFrame([(HISTORY_TOPIC, 0, 0, bytearray(value) if value else None)],
                                 "topic string, kafka_partition long, kafka_offset long, value binary")
    assert normalize_candles(rows, F.lit(date(2026, 1, 2))).first().reason == reason


def test_numbers_and_times_from_text(spark):
    texts = {"1.5": 1.5, " 2 ": 2.0, "-1e3": -1000.0, ".5": 0.5, "5f": None, "2d": None, "0x1p3": None, "x": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_double("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts
    times = spark.createDataFrame([("2024-01-01T00:00:00+02:00",), ("2024-01-01T00:00:00",)], "t string").select(
        F.unix_seconds(iso_text_to_timestamp("t")), F.unix_seconds(zoneless_text_to_timestamp("t"))).collect()
    assert [tuple(r) for r in times] == [(1704060000, None), (1704067200, 1704067200)]


def test_landed_bodies(spark):
    day = date(2026, 1, 1)
    bodies = ['[{"id":"A"},"{\\"id\\":\\"B\\"}",3,null]', "[{'id':'A'}]", '[{"id":"A"}] x']
    pages = spark.createDataFrame([(day, i, datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)],
                                  "snapshot_date date, page long, fetched_at timestamp, status_code int, body string")
    assert [r.id for r in L.catalog_products(pages).orderBy("catalog_pos").collect()] == ["A", None, None, None]
    stats = spark.createDataFrame([(day, "stats", str(i), datetime(2026, 1, 1), 200, b) for i, b in enumerate(
        ['{"volume_30day":"7"}', '{"volume_30day":"7"}<html>', "{'volume_30day':'7'}", '{"volume_30day":"2d"}'])],
        "snapshot_date date, endpoint string, id string, fetched_at timestamp, status_code int, body string")
    assert [(r.id, r.volume_30d) for r in L.parse_stats(stats).collect()] == [("0", 7.0)]


def test_published_values(spark):
    body = '[[60,1,2,3,"1,234.5",6],[120,null,[2,3],3,null,6],["180",1,2,3,4.5,6]]'
    responses = spark.createDataFrame(
        [("A-B", "3600", 200, body), ("C-D", "3600", 200, "[null]"), ("E-F", "3600", 200, "[] x")],
        "id string, granularity string, status_code int, body string")
    payloads = L.candle_payloads(responses)
    assert {r.id: r.usable for r in payloads.collect()} == {"A-B": True, "C-D": False, "E-F": False}
    stamp = {"id": "A-B", "ingestion_timestamp": "2026-01-02T03:04:05"}
    got = [(r.candle_time, json.loads(r.value)) for r in candle_messages(payloads, F.lit(AS_OF)).orderBy("candle_time").collect()]
    assert got == [(60, {"timestamp": 60, "close": "1,234.5", **stamp}), (120, {"timestamp": 120, "close": None, **stamp}),
                   (180, {"timestamp": "180", "close": 4.5, **stamp})]
    element = '{"id":"A-B","price":"9","rank":4,"step":"0.010","deep":{"a":[1,null]},"note":null}'
    ranked = spark.createDataFrame([(date(2026, 1, 1), 1, "A-B", 5.0, None, element), (date(2026, 1, 1), 2, "A-B", 5.0, 2.5, element)],
                                   "snapshot_date date, rank long, id string, volume_30d double, price double, element string")
    kept = {"step": "0.010", "deep": {"a": [1, None]}, "note": None, "volume_30d": 5.0, **stamp}
    got = [json.loads(r.value) for r in snapshot_messages(ranked, F.lit(AS_OF)).orderBy("rank").collect()]
    assert got == [{**kept, "rank": 1}, {**kept, "rank": 2, "price": 2.5}]


def test_tables_survive_empty_and_interrupted_writes(spark, tmp_path):
    rows = spark.createDataFrame([("A-B", datetime(2026, 1, 1), 1.0, datetime(2026, 1, 1), date(2026, 1, 1))], SCHEMAS[CANDLE_HISTORY])
    target = str(tmp_path / "history")
    assert write_partitioned_history(spark, rows.limit(0), target).count() == 0
    assert write_partitioned_history(spark, rows, target).count() == 1
    root = str(tmp_path / "merged")
    rows.write.parquet(f"{root}/data/v=1")  # what an interrupted first attempt may leave
    replace_table(rows, root, 1)
    assert read_committed(spark, root, SCHEMAS[CANDLE_HISTORY], rows.columns).count() == 1


def test_last_of_repeated_keys_counts(spark):
    element = '{"id":"A-B","step":1,"step":2,"deep":{"a":1,"a":3}}'
    rows = spark.createDataFrame([(HISTORY_TOPIC, 0, 0, bytearray(b'{"id":"A","id":"B","timestamp":1,"close":1,"close":2}'))],
                                 "topic string, kafka_partition long, kafka_offset long, value binary")
    got = normalize_candles(rows, F.lit(date(2026, 1, 2))).first()
    assert (got.id, got.close) == ("B", 2.0)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ranked = spark.createDataFrame([(date(2026, 1, 1), 1, "A-B", 5.0, None, element)],
                                   "snapshot_date date, rank long, id string, volume_30d double, price double, element string")
    assert json.loads(snapshot_messages(ranked, F.lit(AS_OF)).first().value) == {
        "id": "A-B", "step": 2, "deep": {"a": 3}, "volume_30d": 5.0, "rank": 1, "ingestion_timestamp": "2026-01-02T03:04:05"}
