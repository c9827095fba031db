"""Calendar windows on made-up candles: far dates, nulls and values that are no numbers."""

import math

import pytest

from candela.operators import calendar as CAL
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS


def candles(spark, rows):
    values = ", ".join(f"('{i}', timestamp'{t}', {c}, null, null)" for i, t, c in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(id, timestamp, close, ingestion_timestamp, partition_date)").to(
        spark.createDataFrame([], SCHEMAS[CANDLE_HISTORY]).schema)


def test_volatility_of_far_dates_nulls_and_nan(spark):
    df = candles(spark, [("A", "2500-01-01 00:00:00", "1D"), ("A", "2500-01-01 01:00:00", "3D"),
                         ("A", "2500-01-01 02:00:00", "CAST(NULL AS DOUBLE)"), ("A", "2500-01-03 00:00:00", "double('NaN')"),
                         ("A", "2500-01-03 01:00:00", "5D"), ("B", "2500-01-01 00:00:00", "-1D"), ("B", "2500-01-01 01:00:00", "1D")])
    got = {(r.id, r.timestamp.day, r.timestamp.hour): r for r in CAL.multi_horizon_volatility(df, (1, 7)).collect()}
    assert got["A", 1, 0].volatility_1d is None
    assert got["A", 1, 2].close is None and got["A", 1, 2].volatility_1d == pytest.approx(math.sqrt(2))
    assert got["A", 1, 2].coefficient_variation_1d == pytest.approx(math.sqrt(2) / 2)
    assert got["A", 3, 0].volatility_1d is None and math.isnan(got["A", 3, 0].volatility_7d)
    assert math.isnan(got["A", 3, 1].volatility_1d) and math.isnan(got["A", 3, 1].coefficient_variation_7d)
    assert got["B", 1, 1].volatility_1d == pytest.approx(math.sqrt(2)) and got["B", 1, 1].coefficient_variation_1d is None


def test_beta_of_far_dates(spark):
    rows = [(i, f"2500-01-01 0{h}:00:00", f"{c}D") for i, closes in (("BTC-USD", (100, 110, 99, 120)), ("A", (100, 120, 96, 100)))
            for h, c in enumerate(closes)]
    got = {(r.id, r.timestamp.hour): r.beta_1d for r in CAL.multi_horizon_beta(candles(spark, rows), (1,)).collect()}
    assert got["BTC-USD", 1] is None and got["BTC-USD", 3] == pytest.approx(1.0)
    x, y = (0.1, -0.1, 120 / 99 - 1), (0.2, -0.2, 100 / 96 - 1)
    mx, my = sum(x) / 3, sum(y) / 3
    slope = sum((a - mx) * (b - my) for a, b in zip(x, y, strict=True)) / sum((a - mx) ** 2 for a in x)
    assert got["A", 3] == pytest.approx(slope)
