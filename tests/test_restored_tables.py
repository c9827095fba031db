"""Bars from landed candles, tables filled from landed responses, and simulated portfolios. All rows are made up for the tests."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.operators import bars as BR
from candela.operators import portfolio as PF
from candela.plans import analytics as A
from candela.plans import maintenance as MT
from candela.plans import restore as RS
from candela.plans import universe as PU
from candela.sources.tables import CANDLE_HISTORY, CANDLE_RESPONSES, SCHEMAS, read_table

START = datetime(2026, 1, 1)
EPOCH = 1_767_225_600  # the same time in seconds


def response(spark, *bodies, granularity="3600", status=200):
    rows = [("A", START, START, granularity, START + timedelta(seconds=i), status, b if b is None or isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS[CANDLE_RESPONSES])


def test_bars_skip_bad_candles_singly(spark):
    first = [[EPOCH, 1, 9, 5, 6, 10], ["%d" % (EPOCH + 3600), "2", "7", "6", "3", "30", "x"], "[1,2,3,4,5,6]", None, 7, {"a": 1}, [EPOCH + 7200, 1, 2, 3, 4],
             [EPOCH + 7200, 1, 2, 3, None, 5], [EPOCH + 7200, 1, math.nan, 3, 4, 5], [9e18, 1, 1, 1, 1, 1], [EPOCH + 86400, 1, 1, 1, 1, 0]]
    again = [[EPOCH, 1, 8, 5, 4, 10]]
    found = response(spark, first, again, "{}", "x", None).unionByName(response(spark, first, granularity="ONE_DAY")).unionByName(
        response(spark, [[EPOCH, 0, 99, 5, 4, 10]], granularity="ONE_HOUR", status=500))
    got = BR.daily_bars(BR.hourly_bars(found)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(date(2026, 1, 1), 5.0, 8.0, 1.0, 3.0, 40.0, 130.0, 3.25, 2), (date(2026, 1, 2), 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, None, 1)]


def test_liquidity_halves_with_volume(spark, sf_small):
    bars = BR.hourly_bars(read_table(spark, sf_small, CANDLE_RESPONSES))
    once, twice = ({(r.id, r.month): r for r in BR.market_liquidity(b).collect()} for b in (bars, bars.withColumn("volume", F.col("volume") * 2)))
    assert once and once.keys() == twice.keys()
    for key, r in once.items():
        assert twice[key].price_impact == pytest.approx(r.price_impact / 2) and twice[key].liquidity_rank == r.liquidity_rank


def test_filled_history(spark, tmp_path):
    """A hole of 400 hours with one landed candle becomes that candle and requests of at most a week; a rerun adds nothing."""
    path = str(tmp_path / "table")
    rows = [("A", START + timedelta(hours=h), c, None, START.date()) for h, c in ((0, 1.0), (401, 2.0), (402, math.nan), (403, None), (404, 3.0), (404, None))]
    MT.write_partitioned_history(spark, spark.createDataFrame(rows, SCHEMAS[CANDLE_HISTORY]), path)
    landed = response(spark, [[EPOCH + 3600 * h, 1, 1, 1, 5.0 + h, 1] for h in (-1, 0, 2, 405)], [[EPOCH + 7200, 1, 1, 1, 8.0, 1]])

    def at(ts):
        return None if ts is None else (ts - START) / timedelta(hours=1)
    got = sorted((at(r.timestamp), r.close, at(r.request_start), at(r.request_end)) for r in RS.fill_history(spark, path, landed).collect())
    want = [(1, None, 1, 2), (2, 8.0, None, None)] + [(h, None, s, e) for s, e in ((3, 171), (171, 339), (339, 401), (402, 404)) for h in range(s, e)]
    assert got == want
    assert spark.read.parquet(path).count() == len(rows) + 1
    again = RS.fill_history(spark, path, landed)
    assert again.count() == len(want) - 1 and again.filter("close is not null").isEmpty() and spark.read.parquet(path).count() == len(rows) + 1
    assert spark.read.parquet(f"{path}_requests").count() == 5


def test_restored_snapshots_stay(spark, odd_dir, tmp_path):
    path = str(tmp_path / "table")
    table = RS.restore_snapshots_job(spark, odd_dir, path)
    days = {r.snapshot_date for r in table.filter("restored").select(F.col("partition_date").alias("snapshot_date")).distinct().collect()}
    report = {r.snapshot_date: r.restored for r in spark.read.parquet(f"{path}_missing_days").collect()}
    assert days and days == {day for day, restored in report.items() if restored}
    again = RS.restore_snapshots_job(spark, odd_dir, path)
    assert again.filter("restored").isEmpty() and again.drop("restored").exceptAll(table.drop("restored")).isEmpty() and again.count() == table.count()


def test_backfill_of_the_ranked_universe(spark, sf_small):
    """Exactly the messages of responses fetched on a day that ranks their pair."""
    ranked = {(r.snapshot_date, r.id) for r in PU.rank_universe_job(spark, sf_small).collect()}
    rows = PU.candle_rows_job(spark, sf_small).withColumn("seconds", F.unix_seconds("timestamp")).collect()
    want = sorted((r.fetched_at.date(), r.id, r.range_start, r.seconds) for r in rows if (r.fetched_at.date(), r.id) in ranked)
    got = PU.backfill_universe_job(spark, sf_small).collect()
    assert want and len(want) < len(rows) and sorted((r.run_date, r.key, r.range_start, r.candle_time) for r in got) == want
    assert all(json.loads(r.value)["id"] == r.key for r in got[:1000])


def test_simulated_outcomes_keep_their_probabilities(spark, sf_small):
    """With two possible days the outcomes are binomial, so each quantile's true probability is known."""
    returns = spark.createDataFrame([(date(2026, 1, 1), 0.1), (date(2026, 1, 2), -0.05)], "day date, basket_return double")
    outcomes = np.array([1.1 ** k * 0.95 ** (30 - k) - 1 for k in range(31)])
    chance = np.array([math.comb(30, k) / 2 ** 30 for k in range(31)])
    got = PF.simulate_outcomes(returns).collect()
    assert [r.probability for r in got] == list(PF.PROBABILITIES) and {r.days for r in got} == {2}
    for r in got:
        assert chance[outcomes < r.outcome - 1e-9].sum() <= r.probability + 0.002
        assert chance[outcomes <= r.outcome + 1e-9].sum() >= r.probability - 0.002
    assert PF.simulate_outcomes(returns.limit(0)).count() == 0
    assert A.simulate_portfolio_job(spark, sf_small).count() == len(PF.PROBABILITIES)


def test_basket_counts_pairs_with_both_days(spark):
    closes = {"A": {0: 1.0, 1: 2.0, 2: 2.0}, "B": {0: 1.0, 2: 4.0, 3: 5.0}, "OUT": {0: 1.0, 1: 9.0}}
    daily = spark.createDataFrame([(k, START.date() + timedelta(days=i), c) for k, v in closes.items() for i, c in v.items()], "id string, day date, close double")
    got = PF.basket_returns(daily.filter("id <> 'OUT'"), daily, 2).orderBy("day").collect()
    assert [(r.day.day, r.basket_return) for r in got] == [(3, 0.0), (4, 0.25)]
