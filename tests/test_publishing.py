"""Published messages parse as JSON and carry exactly the promised fields."""

import json
import os

import pytest

from candela.plans import universe as PU
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def test_candle_messages(spark, folder):
    msgs = PU.backfill_candles_job(spark, folder).collect()
    assert msgs
    for m in msgs:
        v = json.loads(m.value)
        assert set(v) == {"timestamp", "close", "id", "ingestion_timestamp"}
        assert v["id"] == m.key
        assert m.candle_time == int(float(v["timestamp"]))


def test_snapshot_messages(spark, folder):
    ranked = {(r.snapshot_date, r.rank): r for r in PU.rank_universe_job(spark, folder).collect()}
    msgs = PU.publish_snapshots_job(spark, folder).collect()
    assert len(msgs) == len(ranked)
    for m in msgs:
        v = json.loads(m.value)
        r = ranked[(m.snapshot_date, m.rank)]
        assert m.topic == "market-data" and m.key == r.id == v["id"]
        assert v["rank"] == r.rank and v["volume_30d"] == r.volume_30d
        assert ("price" in v) == (r.price is not None)
        assert "T" in v["ingestion_timestamp"] and "+" not in v["ingestion_timestamp"]


def test_candle_messages_match_candle_rows(spark, folder):
    msgs = PU.backfill_candles_job(spark, folder)
    rows = PU.candle_rows_job(spark, folder)
    assert msgs.count() == rows.count()
    by_id = {r.key: r["count"] for r in msgs.groupBy("key").count().collect()}
    assert by_id == {r.id: r["count"] for r in rows.groupBy("id").count().collect()}
