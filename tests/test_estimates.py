"""Queries without a SQL statement, checked against brute force or their error bounds."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candela.operators import metrics as M
from candela.operators import messages as MS
from candela.plans.analytics import candle_series
from candela.sources.tables import TOPIC_LOG, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def returns(spark, sf_small):
    return M.hourly_returns(candle_series(spark, sf_small)).persist()


def brute_ewma(rows, lam):
    out = {}
    by_id = defaultdict(list)
    for r in rows:
        if r.simple_return is not None:
            by_id[r.id].append((r.timestamp, r.simple_return))
    for pair, seq in by_id.items():
        v = None
        for ts, x in sorted(seq):
            v = x * x if v is None else lam * v + (1 - lam) * x * x
            out[(pair, ts)] = math.sqrt(v)
    return out


@pytest.mark.parametrize("bucket", [None, 5 * 3600])
@pytest.mark.parametrize("lam", [0.94, 0.5, 0.01])
def test_ewma_matches_recursion(returns, lam, bucket):
    want = brute_ewma(returns.collect(), lam)
    got = {(r.id, r.timestamp): r.ewma_volatility
           for r in M.ewma_volatility(returns, lam, bucket_seconds=bucket).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if abs(got[k] - want[k]) > 1e-9 * max(1.0, abs(want[k]))]
    assert not bad, bad[:3]


def test_quantiles_within_rank_error(returns):
    values = defaultdict(list)
    for r in returns.collect():
        if r.simple_return is not None:
            values[r.id].append(r.simple_return)
    got = {r.id: r for r in M.approx_return_quantiles(returns).collect()}
    assert got.keys() == values.keys()
    for pair, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[pair]
        assert row.n == n
        for q, name in zip(M.QUANTILES, ["q01", "q05", "q50", "q95", "q99"]):
            v = row[name]
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions, (pair, name, v)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= math.ceil(0.01 * n), (pair, name)


def test_distinct_keys_within_error(spark):
    records = read_table(spark, os.path.join(data_root(), "sf0.01"), TOPIC_LOG)
    exact = {(r.topic, r.day): r.keys for r in
             MS.ingestion_counts(records, F.current_date()).collect()}
    approx = {(r.topic, r.day): r for r in MS.approx_distinct_keys(records).collect()}
    assert exact.keys() == approx.keys()
    ok = sum(abs(approx[k].keys_approx - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)
    assert ok >= 0.95 * len(exact)


def brute_drawdown(rows):
    by_id = defaultdict(list)
    for r in rows:
        if r.close is not None and r.close > 0:
            by_id[r.id].append((r.timestamp, r.close))
    out = {}
    for pair, seq in by_id.items():
        seq.sort()
        peak, peak_ts, best = -1.0, None, (0.0, None, None)
        for ts, c in seq:
            if c > peak:
                peak, peak_ts = c, ts
            dd = 1 - c / peak
            if dd > best[0]:
                best = (dd, peak_ts, ts)
        out[pair] = best
    return out


@pytest.mark.parametrize("bucket", [None, 7200])
def test_drawdown_matches_scan(spark, sf_small, bucket):
    series = candle_series(spark, sf_small)
    want = brute_drawdown(series.collect())
    kwargs = {} if bucket is None else {"bucket_seconds": bucket}
    got = {r.id: (r.max_drawdown, r.peak_timestamp, r.trough_timestamp)
           for r in M.max_drawdown(series, **kwargs).collect()}
    assert got.keys() == want.keys()
    for k, (dd, pt, tt) in want.items():
        assert abs(got[k][0] - dd) <= 1e-12 and got[k][1:] == (pt, tt), (k, got[k], want[k])


@pytest.mark.parametrize("bucket", [3 * 3600])
def test_price_index_small_buckets_equal(spark, sf_small, bucket):
    series = candle_series(spark, sf_small)
    a, b = M.price_index(series, bucket), M.price_index(series)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_correlation_blocks_do_not_change_result(returns):
    from candela.operators.correlations import return_correlations
    one = return_correlations(returns)
    many = return_correlations(returns, ids_per_block=3)
    a = {(r.id_a, r.id_b): (r.observations, r.correlation) for r in one.collect()}
    b = {(r.id_a, r.id_b): (r.observations, r.correlation) for r in many.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert (a[k][1] is None and b[k][1] is None) or abs(a[k][1] - b[k][1]) < 1e-9


def test_drawdown_recovery_matches_scan(spark, sf_small):
    series = candle_series(spark, sf_small)
    rows = series.collect()
    worst = brute_drawdown(rows)
    by_id = defaultdict(list)
    for r in rows:
        if r.close is not None and r.close > 0:
            by_id[r.id].append((r.timestamp, r.close))
    got = {r.id: r for r in M.drawdown_recovery(series).collect()}
    assert got.keys() == worst.keys()
    for pair, (dd, peak_ts, trough_ts) in worst.items():
        seq = sorted(by_id[pair])
        rec = None
        if dd > 0:
            peak = dict(seq)[peak_ts]
            rec = next((ts for ts, c in seq if ts > trough_ts and c >= peak), None)
        assert got[pair].recovery_timestamp == rec, pair
        if rec is not None:
            assert got[pair].recovery_hours == int((rec - trough_ts).total_seconds() // 3600)
