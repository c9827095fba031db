"""Market studies and table repairs against plain statements of their results. All candles are made up for the tests."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import forecast as FC
from candela.operators import history as H
from candela.operators import messages as MS
from candela.operators import metrics as M
from candela.operators import portfolio as PF
from candela.operators import quality as Q
from candela.plans import analytics as A
from candela.plans import maintenance as MT
from candela.operators.universe import HISTORY_TOPIC
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS, read_table

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("bucket_hours", [2, 5, 10_000])
def test_stale_runs_across_buckets(spark, bucket_hours):
    rng = random.Random(6)
    rows = [(pair, START + timedelta(hours=h), rng.choice((1.0, 1.0, 1.0, 0.0, None, math.nan))) for pair in "AB" for h in range(150)
            if rng.random() < 0.95] + [("C", START + timedelta(hours=h), 7.0) for h in range(60)]
    want, by_id = set(), defaultdict(list)
    for pair, at, close in rows:
        by_id[pair].append((at, close))
    for pair, series in by_id.items():
        run = []
        for at, close in [*series, (None, None)]:
            if not (run and at == run[-1] + timedelta(hours=1) and close == value):
                if len(run) > 2:
                    want.add((pair, run[0], run[-1], len(run), value))
                run = []
            if close is not None and not math.isnan(close):
                run, value = [*run, at], close
    candles = spark.createDataFrame(rows, "id string, timestamp timestamp, close double")
    assert {tuple(r) for r in Q.stale_prices(candles, 2, bucket_hours * 3600).collect()} == want


def test_repair_keeps_or_sets_aside_every_row(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, CANDLE_HISTORY)
    at = START
    more = [("X", at, 1.0, at + timedelta(hours=2), None), ("X", at, 1.0, at + timedelta(hours=2), None), ("X", at, None, at + timedelta(hours=3), None),
            ("X", at, 2.0, at, None), ("Y", at, math.inf, None, None), ("Y", at, 3.0, None, None)]
    history = history.unionByName(spark.createDataFrame(more, SCHEMAS[CANDLE_HISTORY]))
    kept, counts = MT.repair_history(spark, history, str(tmp_path / "a"))
    found = {r.reason: r["rows"] for r in counts.collect()}
    aside = Counter(r.reason for r in spark.read.parquet(str(tmp_path / "a_set_aside")).collect())
    assert sum(found.values()) == history.count() and found.pop(None) == kept.count() and found == aside
    assert {(r.id, r.close, r.partition_date) for r in kept.filter("id in ('X', 'Y')").collect()} == {("X", 1.0, at.date()), ("Y", 3.0, at.date())}
    again, counts = MT.repair_history(spark, kept, str(tmp_path / "b"))
    assert [r.reason for r in counts.collect()] == [None] and again.exceptAll(kept).isEmpty() and again.count() == kept.count()


def test_least_variance_weights():
    """No small shift of weight between two columns lowers the variance."""
    rng = np.random.default_rng(7)
    for days, pairs in ((30, 5), (30, 25), (6, 20), (30, 1)):
        returns = rng.normal(0, 0.02, (days, pairs)) + rng.normal(0, 0.02, (days, 1))
        weights = PF.least_variance_weights(returns)
        least = (returns @ weights).std(ddof=1)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        for i in range(pairs):
            for step in (1e-2, 1e-4):
                other = weights * (1 - step) + step * np.eye(pairs)[i]
                assert (returns @ other).std(ddof=1) >= least - 1e-9
    assert PF.least_variance_weights(np.zeros((5, 3))).sum() == pytest.approx(1)


def test_minimum_risk_portfolio(spark, sf_small):
    """Fills days without a close, and leaves out pairs that begin within the month."""
    day = date(2026, 3, 1)
    closes = {"A": {0: 10.0, 20: 11.0, 45: 12.0}, "B": {i: 100.0 + i % 3 for i in range(46)}, "LATE": {i: 5.0 for i in range(40, 46)}}
    daily = spark.createDataFrame([(k, day + timedelta(days=i), c) for k, v in closes.items() for i, c in v.items()], "id string, day date, close double")
    got = {r.id: r for r in PF.minimum_risk_portfolio(daily.select("id"), daily).collect()}
    filled = {k: [v[max(j for j in v if j <= i)] for i in range(15, 46)] for k, v in closes.items() if k != "LATE"}
    returns = np.array([[b / a - 1 for a, b in zip(c, c[1:], strict=False)] for c in filled.values()]).T
    shares = np.linspace(0, 1, 100_001)
    spread = np.sqrt([np.var(returns[:, 0] * s + returns[:, 1] * (1 - s), ddof=1) for s in shares[::100]])
    assert got.keys() == filled.keys() and got["A"].portfolio_volatility <= spread.min() * 1.000001
    assert got["A"].weight + got["B"].weight == pytest.approx(1)
    assert PF.minimum_risk_portfolio(daily.select("id"), daily.filter("day < '2026-03-02'")).count() == 0
    assert A.minimum_risk_portfolio_job(spark, sf_small).agg(F.sum("weight")).first()[0] == pytest.approx(1)


def test_forecast_is_the_least_squares_fit(spark, sf_small):
    returns = M.hourly_returns(A.candle_series(spark, sf_small))
    days = defaultdict(lambda: defaultdict(float))
    for r in returns.collect():
        if r.simple_return is not None and -1 < r.simple_return < math.inf:
            days[r.id][r.timestamp.date()] += r.simple_return ** 2
    known, last = [], {}
    for pair, sums in days.items():
        v = np.sqrt([sums[d] for d in sorted(sums)])
        for i in range(29, len(v)):
            row = [1.0, v[i], v[i - 6:i + 1].mean(), v[i - 29:i + 1].mean()]
            last[pair] = (v[i], row)
            if i + 1 < len(v):
                known.append([*row, v[i + 1]])
    known = np.array(known)
    weights = np.linalg.lstsq(known[:, :4], known[:, 4], rcond=None)[0]
    got = {r.id: (r.volatility, r.forecast) for r in FC.forecast_volatility(returns).collect()}
    assert got == {k: (pytest.approx(v), pytest.approx(max(0.0, float(weights @ row)), rel=1e-6)) for k, (v, row) in last.items()}
    steady = spark.createDataFrame([("A", START + timedelta(days=i), 0.1) for i in range(60)], "id string, timestamp timestamp, simple_return double")
    assert [r.forecast for r in FC.forecast_volatility(steady).collect()] == [None]
    assert FC.forecast_volatility(steady.limit(3)).count() == 0


def test_replayed_messages_load_as_they_were(spark, tmp_path):
    closes = [0.1 + 0.2, 1e-310, 1.7976931348623157e308, -0.0, 5e22, None, 123456789.123456789, math.nan, math.inf, -math.inf]
    ids = ['A"\\é', "a b", "日本"]
    rows = [(ids[i % 3], START + timedelta(hours=i), c, [START, START + timedelta(microseconds=5), None][i % 3], None) for i, c in enumerate(closes)]
    history = spark.createDataFrame([*rows, ("", START, 1.0, None, None)], SCHEMAS[CANDLE_HISTORY])
    sent, n = MT.replay_history(spark, history, str(tmp_path / "topic"))
    assert n == len(rows) + 1 and sent.filter("key is null").count() == 1
    assert all(json.loads(r.value)["close"] is None or isinstance(json.loads(r.value)["close"], float) for r in sent.collect())
    records = spark.read.parquet(str(tmp_path / "topic")).filter("key is not null")
    loaded = MS.normalize_candles(records, F.current_date()).select(*H.HISTORY_COLUMNS[:4], F.lit(HISTORY_TOPIC))
    got = {(r[0], r[1]): (repr(r[2]), r[3]) for r in loaded.collect()}
    assert got == {(r[0], r[1]): (repr(r[2]), r[3]) for r in rows}
