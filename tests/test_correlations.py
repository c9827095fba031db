"""Correlations exist for every pair that moves at all."""

import math
from datetime import datetime, timedelta

import pytest

from candela.operators.correlations import return_correlations


def test_small_movements_around_a_level(spark):
    hours = [datetime(2026, 1, 1) + timedelta(hours=h) for h in range(400)]
    wobble = [1e-8 * ((h * 7) % 11) for h in range(400)]
    series = {"A": [0.1 + w for w in wobble], "B": [0.2 + 3 * w for w in wobble], "C": [0.1] * 400}
    rows = [(k, t, v) for k, values in series.items() for t, v in zip(hours, values, strict=True)]
    got = {(r.id_a, r.id_b): r.correlation for r in return_correlations(
        spark.createDataFrame(rows, "id string, timestamp timestamp, simple_return double")).collect()}
    assert got == {("A", "B"): pytest.approx(1.0, abs=1e-6), ("A", "C"): None, ("B", "C"): None}


def test_lone_pair_in_a_chunk_and_nan_returns(spark):
    """A week in which one pair alone trades adds nothing; a NaN return counts as shared and makes the result NaN."""
    start = datetime(2026, 1, 1)
    rows = [("A", start + timedelta(days=30 + h), float(h)) for h in range(3)]
    rows += [(k, start + timedelta(hours=h), float(h * h % 5)) for k in "ABC" for h in range(4)]
    rows += [("C", start + timedelta(hours=9), math.nan), ("A", start + timedelta(hours=9), 1.0), ("D", start, 1.0)]
    got = {(r.id_a, r.id_b): (r.observations, r.correlation) for r in return_correlations(
        spark.createDataFrame(rows, "id string, timestamp timestamp, simple_return double")).collect()}
    assert got.pop(("A", "C"))[0] == 5 and got.pop(("B", "C"))[0] == 4
    assert got == {("A", "B"): (4, pytest.approx(1.0)), **{(k, "D"): (1, None) for k in "ABC"}}
    nan = return_correlations(spark.createDataFrame(rows, "id string, timestamp timestamp, simple_return double")).filter(
        "id_a = 'A' AND id_b = 'C'").first().correlation
    assert math.isnan(nan)
