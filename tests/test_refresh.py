"""Refreshed metric tables equal those computed anew. All candles are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.operators import metrics as M
from candela.plans import refresh as R
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS
from tests.oracle import assert_same_rows, rows_of

START = datetime(2026, 1, 1)
BUCKET = 20 * 3600


def candle(pair, hour, close, sent):
    at = START + timedelta(hours=hour)
    return (pair, at, close, START + timedelta(days=sent), at.date())


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(5)
    rows = [candle(pair, h, rng.choice((100.0, 101.0, 99.5, 103.0, None) if h % 9 else (100.0, 102.0)), 30) for pair in ("BTC-USD", "A", "B", "C")
            for h in range(200) if rng.random() < 0.8 and not (pair == "B" and 60 < h < 130)]
    return spark.createDataFrame(rows, SCHEMAS[CANDLE_HISTORY])


def expected(history, arrived):
    series = H.dedupe_history(history.unionByName(arrived))
    hour = ["id", "timestamp"]
    return (M.price_index(series).select(*hour, "close", "price_index")
            .join(M.volatility_metrics(series).select(*hour, "volatility_7d"), hour)
            .join(M.rolling_beta(series).select(*hour, "beta_30d"), hour, "left"))


@pytest.mark.parametrize("arrivals", [
    [("A", 100, 150.0), ("A", 199, 98.0)],  # a late candle reaches later rows
    [("BTC-USD", 70, 150.0)],  # a benchmark candle reaches every pair
    [("BTC-USD", 71, None), ("B", 61, float("nan"))],  # rows lose their match; NaN stays in its frames
    [("C", -5, 50.0), ("D", 3, 1.0), ("D", 4, 2.0)],  # a new first candle, and a new pair
    [],
])
def test_refresh_equals_full_computation(spark, history, tmp_path, arrivals):
    arrived = spark.createDataFrame([candle(*a, 40) for a in arrivals], SCHEMAS[CANDLE_HISTORY])
    columns = ["id", "timestamp", "close", "price_index", "volatility_7d", "beta_30d"]
    want = rows_of(expected(history, arrived), columns)
    for again in (False, True):
        got = R.refresh_metrics(spark, history, arrived, str(tmp_path), bucket_seconds=BUCKET)
        assert_same_rows(rows_of(got, columns), want, 2)
        assert got.filter("change <> 'same'").count() == (0 if again else len(arrivals))


def test_interrupted_refresh_starts_over(spark, history, tmp_path, monkeypatch):
    arrived = spark.createDataFrame([candle("BTC-USD", 70, 150.0, 40)], SCHEMAS[CANDLE_HISTORY])
    with monkeypatch.context() as broken:
        broken.setattr(R, "refreshed_beta", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.refresh_metrics(spark, history, arrived, str(tmp_path), bucket_seconds=BUCKET)
    got = R.refresh_metrics(spark, history, arrived, str(tmp_path), bucket_seconds=BUCKET)
    assert got.filter("change <> 'same'").count() == 1
    assert_same_rows(rows_of(got.drop("change")), rows_of(expected(history, arrived), got.columns[:-1]), 2)


def test_few_buckets_are_computed_again(spark, history):
    merged = R.merged_changes(H.dedupe_history(history), spark.createDataFrame([candle("A", 100, 150.0, 40)], SCHEMAS[CANDLE_HISTORY]))
    from candela.operators import series as S
    reach = S.with_context(S.reached(S.rows_per_bucket(merged, F.col("touched"), BUCKET), 7), 7).collect()
    assert {r.id for r in reach} == {"A"} and sum(r[S.AFFECTED] for r in reach) == 2 and len(reach) == 3
