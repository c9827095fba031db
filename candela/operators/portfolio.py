"""Studies on daily closes: momentum, downturns, ranking changes, the mix that varies least and what a mix may gain.

Tables of one row per day or week are calendar-sized and may be ordered as a
whole; rows of all pairs are only grouped and joined by pair, day or week.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.history import DAILY_CLOSE_SQL
from candela.operators.metrics import BENCHMARK_ID
from candela.operators.snapshots import UNIVERSE_CHANGES_SQL


def priced_days(daily: DataFrame) -> DataFrame:
    """``id, day, close`` of the daily closes that are finite and above 0."""
    return daily.filter((F.col("close") > 0) & (F.col("close") < F.lit(float("inf")))).select("id", "day", "close")


PRICED_DAYS_SQL = f"SELECT id, day, close FROM ({DAILY_CLOSE_SQL}) WHERE close > 0 AND isfinite(close)"


def momentum_backtest(daily: DataFrame, top: int = 5, benchmark: str = BENCHMARK_ID) -> DataFrame:
    """Hold the past week's ``top`` performers in equal parts from Monday to Monday, beside the benchmark.

    Each row is a week and a held pair. ``portfolio_value`` and
    ``benchmark_value`` are as of the week's end. A pair or benchmark without a
    close on that day counts with its latest one before.
    """
    days = priced_days(daily)
    monday = F.date_trunc("week", "day").cast("date")
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    week_starts = F.filter(F.transform(F.sequence(F.lit(0), F.floor(F.datediff("last", "first") / 7).cast("int") + 1),
                                       lambda i: F.date_add(F.date_trunc("week", "first").cast("date"), i * 7)),
                           lambda m: (m >= F.date_add("first", 7)) & (m <= F.date_sub("last", 7)))
    weeks = span.select(F.explode(week_starts).alias("week_start"))

    # A day belongs to the week that it lies in, a Monday also to the one that ends with it.
    mondays = F.when(F.dayofweek("day") == 2, F.array("day", F.date_sub("day", 7))).otherwise(F.array(monday))
    weekly = (days.withColumn("week_start", F.explode(mondays)).groupBy("id", "week_start")
              .agg(F.max_by("close", "day").alias("end_close"), F.max(F.when(F.col("day") == F.col("week_start"), F.col("close"))).alias("close")))
    before = weekly.select("id", F.date_add("week_start", 7).alias("week_start"), F.col("close").alias("_before"))
    scored = (weekly.join(F.broadcast(weeks), "week_start").join(before, ["id", "week_start"])
              .withColumn("score", F.col("close") / F.col("_before") - 1).filter(F.col("score").isNotNull()))
    best = Window.partitionBy("week_start").orderBy(F.desc("score"), "id")
    held = (scored.withColumn("rank", F.row_number().over(best).cast("bigint")).filter(F.col("rank") <= top)
            .select("week_start", "rank", "id", "score", (F.col("end_close") / F.col("close") - 1).alias("holding_return")))

    ordered = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = (held.groupBy("week_start").agg(F.avg("holding_return").alias("_growth"))
              .withColumn("portfolio_value", F.lit(100.0) * F.product(1 + F.col("_growth")).over(ordered)).drop("_growth"))
    # The benchmark's latest close up to each week's end, and up to the first Monday.
    own = days.filter(F.col("id") == benchmark)
    ends = own.withColumn("week_start", F.explode(mondays)).groupBy("week_start").agg(F.max_by("close", "day").alias("_end"))
    base = own.join(F.broadcast(weeks.agg(F.min("week_start").alias("_first"))), F.col("day") <= F.col("_first")).agg(
        F.max_by("close", "day").alias("_base"))
    lines = (ends.join(weeks, "week_start", "full").withColumn("_end", F.last("_end", ignorenulls=True).over(ordered))
             .join(F.broadcast(base)).select("week_start", (F.lit(100.0) * F.col("_end") / F.col("_base")).alias("benchmark_value")))
    return held.join(values, "week_start").join(lines, "week_start")


MOMENTUM_BACKTEST_SQL = f"""
WITH d AS ({PRICED_DAYS_SQL}),
s AS (SELECT min(day) AS a, max(day) AS b FROM d),
m AS (SELECT CAST(g AS DATE) AS m FROM s, LATERAL (SELECT unnest(generate_series(date_trunc('week', a)::TIMESTAMP, b::TIMESTAMP, INTERVAL 7 DAY)) AS g)
      WHERE CAST(g AS DATE) >= a + 7 AND CAST(g AS DATE) <= b - 7),
sc AS (SELECT m, n.id, n.close, n.close / p.close - 1 AS score
       FROM m JOIN d n ON n.day = m JOIN d p ON p.id = n.id AND p.day = m - 7),
h AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY score DESC, id) AS rank FROM sc QUALIFY rank <= 5),
r AS (SELECT h.*, (SELECT arg_max(e.close, e.day) FROM d e WHERE e.id = h.id AND e.day <= m + 7) / close - 1 AS holding_return FROM h),
w AS (SELECT m, exp(sum(ln(1 + g)) OVER (ORDER BY m)) * 100 AS v FROM (SELECT m, avg(holding_return) AS g FROM r GROUP BY m))
SELECT r.m AS week_start, rank, id, score, holding_return, w.v AS portfolio_value,
       100 * (SELECT arg_max(close, day) FROM d WHERE id = '{BENCHMARK_ID}' AND day <= r.m + 7)
       / (SELECT arg_max(close, day) FROM d WHERE id = '{BENCHMARK_ID}' AND day <= (SELECT min(m) FROM m)) AS benchmark_value
FROM r JOIN w ON r.m = w.m
"""


def downturn_performance(daily: DataFrame, depth: float = 0.1, benchmark: str = BENCHMARK_ID) -> DataFrame:
    """How each pair fared from the start to the low of every benchmark downturn.

    A downturn is a stretch of days with the benchmark's close below its running
    peak that reaches a loss of ``depth``; the last may still be going on.
    """
    days = priced_days(daily)
    order = Window.orderBy("day")
    series = (days.filter(F.col("id") == benchmark)
              .withColumn("_peak", F.max("close").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_below", F.col("close") < F.col("_peak"))
              .withColumn("_episode", F.count_if(~F.col("_below")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    # An episode opens with the last day at the peak, the row just before the fall.
    episodes = (series.groupBy("_episode").agg(
        F.min("day").alias("start_day"), F.max("_peak").alias("_peak"),
        F.min(F.when(F.col("_below"), F.struct("close", "day"))).alias("_low"))
        .filter(F.col("_low.close") <= (1 - depth) * F.col("_peak"))
        .select("start_day", F.col("_low.day").alias("low_day"), (F.col("_low.close") / F.col("_peak") - 1).alias("benchmark_return")))
    starts = days.select(F.col("day").alias("start_day"), "id", F.col("close").alias("_start"))
    lows = days.select(F.col("day").alias("low_day"), "id", F.col("close").alias("_low"))
    pair_return = F.col("_low") / F.col("_start") - 1
    return (F.broadcast(episodes).join(starts, "start_day").join(lows, ["low_day", "id"])
            .select("start_day", "low_day", "id", pair_return.alias("pair_return"), "benchmark_return",
                    (pair_return - F.col("benchmark_return")).alias("excess_return")))


DOWNTURN_PERFORMANCE_SQL = f"""
WITH d AS ({PRICED_DAYS_SQL}),
p AS (SELECT day, close, max(close) OVER (ORDER BY day) AS peak FROM d WHERE id = '{BENCHMARK_ID}'),
e AS (SELECT *, count(*) FILTER (close >= peak) OVER (ORDER BY day) AS episode FROM p),
w AS (SELECT min(day) AS start_day, arg_min(day, (close, day)) FILTER (close < peak) AS low_day
      FROM e GROUP BY episode HAVING min(close) FILTER (close < peak) <= 0.9 * max(peak))
SELECT start_day, low_day, a.id, b.close / a.close - 1 AS pair_return, bb.close / ba.close - 1 AS benchmark_return,
       b.close / a.close - 1 - (bb.close / ba.close - 1) AS excess_return
FROM w JOIN d a ON a.day = start_day JOIN d b ON b.day = low_day AND b.id = a.id
JOIN d ba ON ba.day = start_day AND ba.id = '{BENCHMARK_ID}' JOIN d bb ON bb.day = low_day AND bb.id = '{BENCHMARK_ID}'
"""


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the smallest ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-12 * max(1.0, np.abs(a.T @ b).max())
    for _ in range(30 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or gain.max() <= tolerance:
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            falling = free & (best <= 0)
            if not falling.any():
                break
            step = (x[falling] / np.maximum(x[falling] - best[falling], 1e-300)).min()
            x = x + step * (best - x)
            free &= x > 1e-15
            x[~free] = 0.0
        x = best
    return x


def least_variance_weights(returns: np.ndarray) -> np.ndarray:
    """Weights, not negative and summing to 1, whose mix of the columns varies least.

    With centred returns ``C``, the least of ``|C x|^2 + (k (sum x - 1))^2`` is a
    multiple of these weights for every ``k``.
    """
    centred = returns - returns.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0).mean()) or 1.0
    x = nonnegative_least_squares(np.vstack([centred, np.full(returns.shape[1], scale)]), np.append(np.zeros(len(returns)), scale))
    return x / x.sum()


def minimum_risk_portfolio(universe: DataFrame, daily: DataFrame, days: int = 31) -> DataFrame:
    """Shares of the pairs in ``universe`` whose mix had the steadiest daily return over the last ``days`` calendar days.

    A day without a close keeps the one before; pairs without any up to the first
    day are left out. The universe is a ranking's top, so its returns, one array
    per pair, fit one small task, which solves for the weights.
    """
    priced = priced_days(daily)
    span = priced.agg(F.greatest(F.min("day"), F.date_sub(F.max("day"), days - 1)).alias("first"), F.max("day").alias("last"))
    chosen = priced.join(F.broadcast(universe.select("id").distinct()), "id").crossJoin(F.broadcast(span))
    # Everything up to the first day counts as that day's close.
    known = chosen.groupBy("id", "first", "last", F.greatest("day", "first").alias("day")).agg(F.max_by("close", "day").alias("close"))
    per_pair = known.groupBy("id", "first", "last").agg(F.map_from_entries(F.collect_list(F.struct("day", "close"))).alias("closes"))
    filled = per_pair.filter(F.map_contains_key("closes", F.col("first"))).select("id", "last", F.transform(
        F.sequence("first", "last"), lambda day: F.try_element_at("closes", day)).alias("closes"))

    def solve(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        closes = pd.DataFrame(np.stack(frame["closes"].to_numpy()).astype(float).T).ffill().to_numpy()
        returns = closes[1:] / closes[:-1] - 1
        if len(returns) < 2:
            return pd.DataFrame()
        weights = least_variance_weights(returns)
        return pd.DataFrame({"id": frame["id"], "weight": weights, "portfolio_volatility": (returns @ weights).std(ddof=1)})

    return filled.groupBy("last").applyInPandas(solve, "id string, weight double, portfolio_volatility double")


def ranking_effect(changes: DataFrame, daily: DataFrame, span: int = 30, benchmark: str = BENCHMARK_ID) -> DataFrame:
    """How prices moved against the benchmark around the days on which pairs entered or left the top universe.

    ``changes`` has a row per pair, ``partition_date`` and ``change``. Both prices are
    compared with the day before the change; ``day_offset`` counts from the day
    of the change. A day on which either has no close is left out.
    """
    days = priced_days(daily)
    market = days.filter(F.col("id") == benchmark).select("day", F.col("close").alias("_market"))
    matched = days.join(market, "day")
    base = matched.select("id", F.date_add("day", 1).alias("partition_date"), F.col("close").alias("_close0"), F.col("_market").alias("_market0"))
    offsets = F.explode(F.sequence(F.lit(-span).cast("bigint"), F.lit(span).cast("bigint")))
    around = (changes.filter(F.col("id") != benchmark).select("id", "partition_date", "change")
              .join(base, ["id", "partition_date"]).withColumn("day_offset", offsets)
              .withColumn("day", F.date_add("partition_date", F.col("day_offset").cast("int"))))
    excess = F.try_divide("close", "_close0") - F.try_divide("_market", "_market0")
    return (around.join(matched, ["id", "day"]).withColumn("_excess", excess).groupBy("change", "day_offset")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("_excess").alias("mean_excess"), F.stddev_samp("_excess").alias("deviation"),
                 F.avg((F.col("_excess") > 0).cast("double")).alias("share_above")))


RANKING_EFFECT_SQL = f"""
WITH c AS ({UNIVERSE_CHANGES_SQL}), p AS ({PRICED_DAYS_SQL}),
m AS (SELECT p.id, p.day, p.close, b.close AS market FROM p JOIN p b ON b.day = p.day AND b.id = '{BENCHMARK_ID}'),
e AS (SELECT c.change, m.day - c.partition_date AS day_offset, m.close / o.close - m.market / o.market AS excess
      FROM c JOIN m o ON o.id = c.id AND o.day = c.partition_date - 1
      JOIN m ON m.id = c.id AND m.day BETWEEN c.partition_date - 30 AND c.partition_date + 30
      WHERE c.id <> '{BENCHMARK_ID}')
SELECT change, day_offset, count(*) AS events, avg(excess) AS mean_excess, stddev_samp(excess) AS deviation,
       avg(CASE WHEN excess > 0 THEN 1.0 ELSE 0.0 END) AS share_above
FROM e GROUP BY 1, 2
"""


def basket_returns(universe: DataFrame, daily: DataFrame, days: int = 365) -> DataFrame:
    """``day, basket_return`` of the pairs in ``universe`` held in equal parts, for the last ``days`` calendar days.

    A pair counts on a day if it has a close then and the day before.
    """
    held = priced_days(daily).join(universe.select("id").distinct(), "id", "left_semi")
    before = held.select("id", F.date_add("day", 1).alias("day"), F.col("close").alias("_before"))
    newest = held.agg(F.max("day")).scalar()
    return (held.join(before, ["id", "day"]).filter(F.col("day") > F.date_sub(newest, days))
            .groupBy("day").agg(F.avg(F.try_divide("close", "_before") - 1).alias("basket_return")))


PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def simulate_outcomes(returns: DataFrame, horizon: int = 30, simulations: int = 2_000_000, seed: int = 1) -> DataFrame:
    """Quantiles of the compounded return over ``horizon`` days drawn from the rows of ``returns``.

    Each day is drawn on its own, all rows equally likely. With two million
    simulations a quantile's probability is off by less than 0.002, five times
    the standard error. The same seed gives the same result. ``returns`` has one
    row per calendar day, few enough for every task to hold them.
    """
    spark = returns.sparkSession
    growth = np.array([1 + r.basket_return for r in returns.orderBy("day").collect()])
    block = 100_000

    def draw(frames):
        for frame in frames:
            for number in frame["id"]:
                picks = np.random.default_rng([seed, number]).integers(0, len(growth), (horizon, block))
                yield pd.DataFrame({"outcome": growth[picks].prod(axis=0) - 1})

    blocks = -(-simulations // block) if len(growth) else 0
    outcomes = spark.range(0, blocks, 1, max(1, blocks)).mapInPandas(draw, "outcome double")
    quantiles = F.percentile_approx("outcome", list(PROBABILITIES), 10_000)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in PROBABILITIES]).alias("probability"), F.col("_outcomes").alias("outcome"))
    return (outcomes.agg(quantiles.alias("_outcomes")).filter(F.col("_outcomes").isNotNull())
            .select(F.explode(pairs).alias("_q")).select("_q.probability", "_q.outcome", F.lit(len(growth)).cast("bigint").alias("days")))
