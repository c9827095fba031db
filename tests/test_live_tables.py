"""Price alerts and loads into an existing table, stopped and started again. All messages are made up for the tests."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candela.operators.universe import HISTORY_TOPIC
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS, TOPIC_LOG
from candela.streaming import alerts as AL
from candela.streaming import extend as EX
from candela.streaming.sources import file_topic_stream

AS_OF = date(2026, 1, 2)
HOUR = 3600
START = 1_767_225_600  # 2026-01-01 00:00 UTC


def land(spark, folder, messages):
    """Each message as a file of its own, in order, so that a stream can take them one by one."""
    for i, (partition, body) in enumerate(messages):
        value = body if isinstance(body, bytes) else json.dumps(body).encode()
        row = (HISTORY_TOPIC, partition, i, datetime(2026, 1, 3) + timedelta(seconds=i), None, bytearray(value))
        spark.createDataFrame([row], SCHEMAS[TOPIC_LOG]).coalesce(1).write.mode("append").parquet(folder)


def candle(pair, hour, close, **more):
    return {"id": pair, "timestamp": START + hour * HOUR, "close": close, **more}


def at(hour):
    return datetime(2026, 1, 1) + timedelta(hours=hour)


def test_alerts_in_either_order_and_across_restarts(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    first = [(0, candle("A", 1, 110.0)), (0, candle("A", 0, 100.0)), (0, candle("A", 2, 111.0)), (1, candle("B", 5, 0.0)),
             (0, candle("B", 6, 5.0)), (0, candle("A", 1, 100.0)), (0, b'{"id":"A","timestamp":0,"close":NaN}')]
    land(spark, topic, first)
    got = AL.stream_price_alerts(spark, file_topic_stream(spark, topic, 1), out, F.lit(AS_OF))
    assert [(r.id, r.timestamp, r.previous_close, r.close, round(r.move, 9)) for r in got.collect()] == [("A", at(1), 100.0, 110.0, 0.1)]
    again = AL.stream_price_alerts(spark, file_topic_stream(spark, topic, 1), out, F.lit(AS_OF))
    assert again.collect() == got.collect()
    land(spark, topic, [(0, candle("B", 7, 4.0)), (0, candle("A", 9, 1.0))])
    more = AL.stream_price_alerts(spark, file_topic_stream(spark, topic, 1), out, F.lit(AS_OF))
    assert sorted((r.id, r.timestamp) for r in more.collect()) == [("A", at(1)), ("B", at(7))]


def test_late_first_arrival_takes_an_alert_back(spark, tmp_path):
    """The copy with the earlier Kafka time counts, also when another partition delivers it later."""
    path = str(tmp_path / "alerts")
    columns = "id string, timestamp timestamp, previous_close double, close double, move double, detected_at timestamp"
    write = AL.alert_batches(path, 0.03)
    write(spark.createDataFrame([("A", at(1), 1.0, 2.0, 1.0, at(2)), ("B", at(1), 1.0, 1.0, 0.0, at(2))], columns), 0)
    write(spark.createDataFrame([("A", at(1), 2.0, 2.0, 0.0, at(2)), ("C", at(1), 1.0, 1.0, 0.0, at(2))], columns), 1)
    assert [(r.id, r.move) for r in AL.read_upserted(spark, path, AL.KEYS, AL.COLUMNS).collect()] == [("A", 0.0)]


def test_table_is_extended_and_resumed(spark, tmp_path, monkeypatch):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    old = spark.createDataFrame([("A", at(0), 1.0, at(1), date(2026, 1, 1))] * 2, SCHEMAS[CANDLE_HISTORY])
    land(spark, topic, [(0, candle("A", 0, 1.0, source="api", Source="x")), (0, candle("A", 1, 2.0, source=3)), (0, b"[1]"),
                        (0, candle("A", 2, "3", note="n"))])

    def load(fields=("source",)):
        table = EX.extend_history(spark, old, file_topic_stream(spark, topic, 1), out, F.lit(AS_OF), fields)
        return table.columns, sorted((r.timestamp, r.close, r["source"]) for r in table.fillna("-", ["source"]).collect())

    real, calls = EX.MS.rejected, []

    def fails_once(found):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("disk full")
        return real(found)
    monkeypatch.setattr(EX.MS, "rejected", fails_once)
    with pytest.raises(Exception, match="disk full"):
        load()
    want = [(at(0), 1.0, "-"), (at(0), 1.0, "-"), (at(0), 1.0, "api"), (at(1), 2.0, "-"), (at(2), 3.0, "-")]
    for _ in range(2):
        assert load() == (["id", "timestamp", "close", "ingestion_timestamp", "partition_date", "source"], want)
    assert spark.read.parquet(f"{out}/historical_data_rejects").count() == 1
    land(spark, topic, [(0, candle("A", 3, 4.0, source="api", note="n"))])
    columns, rows = load(("note",))
    assert columns[5:] == ["source", "note"] and rows == [*want, (at(3), 4.0, "-")]
