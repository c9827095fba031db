"""Analytics jobs over a folder of tables: candle series, metrics and reports.

Each ``*_job(spark, data_dir)`` reads the tables it needs from ``data_dir``
and returns the result as a DataFrame; nothing is collected to the driver.
Jobs over the candle series first write the deduplicated series once under
``spark.checkpoint.dir`` (see :func:`candle_series`); the rest stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import calendar as CAL
from candela.operators.correlations import return_correlations
from candela.operators.forecast import forecast_volatility
from candela.operators import history as H
from candela.operators import metrics as M
from candela.operators import portfolio as PF
from candela.operators import quality as Q
from candela.operators import reports as RP
from candela.operators import snapshots as SN
from candela.session import materialize as materialize_df
from candela.sources.tables import CANDLE_HISTORY, MARKET_SNAPSHOTS, read_table


def candle_series(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """The deduplicated candle series every analytic starts from.

    Most analytics read the series more than once (rows and bucket summaries,
    asset and benchmark returns), so by default it is written once to the
    shared checkpoint folder and read back: the history is scanned and
    deduplicated once, and a lost executor re-reads that copy instead of
    redoing the deduplication.
    """
    series = H.dedupe_history(read_table(spark, data_dir, CANDLE_HISTORY))
    # The deduplicating aggregate already emits rows in (id, timestamp) order,
    # so asking for that order costs no sort and clusters each file by pair.
    return materialize_df(series, "candle-series", sort_by=("id", "timestamp")) if materialize else series


def dedupe_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return candle_series(spark, data_dir, materialize=False)


def history_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.history_profile(read_table(spark, data_dir, CANDLE_HISTORY))


def candle_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each pair's hourly series. The distinct (pair, hour) keys are
    written once, since the gap search reads them in several branches."""
    hours = read_table(spark, data_dir, CANDLE_HISTORY).select("id", "timestamp").distinct()
    return H.candle_gaps(materialize_df(hours, "candle-hours", sort_by=("id", "timestamp")))


def late_arrivals_job(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    return H.late_arrivals(read_table(spark, data_dir, CANDLE_HISTORY), lateness_days * 86400)


def partition_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.partition_drift(read_table(spark, data_dir, CANDLE_HISTORY))


def daily_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_close(candle_series(spark, data_dir))


def price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_index(candle_series(spark, data_dir))


def volatility_metrics_job(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    return M.volatility_metrics(candle_series(spark, data_dir), n)


def hourly_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_returns(candle_series(spark, data_dir))


def rolling_beta_job(spark: SparkSession, data_dir: str, n: int = 30, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return M.rolling_beta(candle_series(spark, data_dir), n, benchmark)


def rolling_correlation_job(spark: SparkSession, data_dir: str, n: int = 30,
                            benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return M.rolling_correlation(candle_series(spark, data_dir), n, benchmark)


def multi_horizon_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAL.multi_horizon_volatility(candle_series(spark, data_dir))


def multi_horizon_beta_job(spark: SparkSession, data_dir: str, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return CAL.multi_horizon_beta(candle_series(spark, data_dir), benchmark=benchmark)


def daily_beta_job(spark: SparkSession, data_dir: str, n: int = 30, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return M.daily_beta(H.daily_close(candle_series(spark, data_dir)), n, benchmark)


def ols_beta_job(spark: SparkSession, data_dir: str, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return M.ols_beta(M.benchmark_matched(candle_series(spark, data_dir), benchmark))


def ewma_volatility_job(spark: SparkSession, data_dir: str, lam: float = 0.94) -> DataFrame:
    return M.ewma_volatility(M.hourly_returns(candle_series(spark, data_dir)), lam)


def approx_return_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_return_quantiles(M.hourly_returns(candle_series(spark, data_dir)))


def max_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.max_drawdown(candle_series(spark, data_dir))


def drawdown_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.drawdown_recovery(candle_series(spark, data_dir))


def compare_performance_job(spark: SparkSession, data_dir: str, ids: list[str] | None = None,
                            as_of=None, days: int = 365) -> DataFrame:
    """A year of index values for chosen pairs (the benchmark by default).

    The index stays relative to each pair's first candle ever; the window only
    selects rows. ``as_of`` defaults to the newest candle of the series.
    """
    ids = [M.BENCHMARK_ID] if ids is None else ids
    history = read_table(spark, data_dir, CANDLE_HISTORY)
    bound = (H.dedupe_history(history).agg(F.max("timestamp")).scalar() if as_of is None
             else F.lit(as_of).cast("timestamp"))
    # The index needs each chosen pair's whole history but no other pair, so
    # the id filter goes into the scan before deduplication.
    idx = M.price_index(H.dedupe_history(history.filter(F.col("id").isin(ids))))
    return (idx.filter((F.col("timestamp") <= bound) &
                       (F.col("timestamp") > bound - F.make_interval(days=F.lit(days))))
            .select("id", "timestamp", "close", "price_index"))


COMPARE_PERFORMANCE_SQL = f"""
WITH p AS ({M.PRICE_INDEX_SQL})
SELECT id, timestamp, close, price_index FROM p
WHERE id IN ('BTC-USD')
  AND timestamp <= (SELECT max(timestamp) FROM candle_history)
  AND epoch_us(timestamp) > (SELECT epoch_us(max(timestamp)) FROM candle_history) - 365 * 86400 * 1000000::BIGINT
"""


def latest_beta_job(spark: SparkSession, data_dir: str, n: int = 30, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    beta = M.rolling_beta(candle_series(spark, data_dir), n, benchmark)
    return M.latest_per_id(beta.select("id", "timestamp", f"beta_{n}d"))


LATEST_BETA_SQL = f"""
WITH b AS ({M.ROLLING_BETA_SQL})
SELECT id, timestamp, beta_30d FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC) AS rn FROM b) WHERE rn = 1
"""


def most_volatile_job(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    vol = M.volatility_metrics(candle_series(spark, data_dir), n)
    latest = M.latest_per_id(vol.select("id", "timestamp", f"volatility_{n}d", f"coefficient_variation_{n}d"))
    return M.rank_desc_nulls_unranked(latest, f"coefficient_variation_{n}d")


MOST_VOLATILE_SQL = f"""
WITH v AS ({M.VOLATILITY_METRICS_SQL}),
l AS (SELECT id, timestamp, volatility_7d, coefficient_variation_7d FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC) AS rn FROM v) WHERE rn = 1)
SELECT l.*, CASE WHEN coefficient_variation_7d IS NOT NULL THEN
         row_number() OVER (ORDER BY coefficient_variation_7d IS NULL, coefficient_variation_7d DESC, id) END AS rank
FROM l
"""


def period_returns_job(spark: SparkSession, data_dir: str, days: int = 365, as_of=None) -> DataFrame:
    """Trailing-period leaderboard. Only candles inside the period are
    deduplicated: the time filter keeps every copy of a kept hour, so it can go
    into the scan."""
    history = read_table(spark, data_dir, CANDLE_HISTORY)
    bound = history.agg(F.max("timestamp")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    inside = history.filter((F.col("timestamp") <= bound) &
                            (F.col("timestamp") > bound - F.make_interval(days=F.lit(days))))
    return M.period_returns(H.dedupe_history(inside), days, bound)


PERIOD_RETURNS_SQL = f"""
WITH s AS ({H.DEDUPE_HISTORY_SQL}),
b AS (SELECT max(timestamp) AS as_of FROM s),
w AS (SELECT s.* FROM s, b WHERE close IS NOT NULL AND timestamp <= b.as_of
      AND epoch_us(timestamp) > epoch_us(b.as_of) - 365 * 86400 * 1000000::BIGINT),
g AS (SELECT id, min(timestamp) AS first_timestamp, arg_min(close, timestamp) AS first_close,
             max(timestamp) AS last_timestamp, arg_max(close, timestamp) AS last_close FROM w GROUP BY id),
r AS (SELECT *, last_close / nullif(first_close, 0) - 1 AS period_return FROM g)
SELECT r.*, CASE WHEN period_return IS NOT NULL THEN
         row_number() OVER (ORDER BY period_return IS NULL, period_return DESC, id) END AS rank
FROM r
"""


def return_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    series = candle_series(spark, data_dir)
    n_ids = series.select("id").distinct().count()
    return return_correlations(M.hourly_returns(series), n_ids=n_ids)


def rolling_sharpe_job(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return RP.rolling_sharpe(M.hourly_returns(candle_series(spark, data_dir)), n)


def hour_of_day_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.hour_of_day_profile(M.hourly_returns(candle_series(spark, data_dir)))


def universe_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = SN.volume_share_history(SN.latest_snapshot_rows(read_table(spark, data_dir, MARKET_SNAPSHOTS)))
    return RP.universe_index(shares, H.daily_close(candle_series(spark, data_dir)))


def beta_regimes_job(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    return RP.beta_regimes(M.rolling_beta(candle_series(spark, data_dir)), days)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes, written once for studies that read them several times."""
    return materialize_df(H.daily_close(candle_series(spark, data_dir, materialize=False)), "daily-closes")


def stale_prices_job(spark: SparkSession, data_dir: str, length: int = 1) -> DataFrame:
    return Q.stale_prices(candle_series(spark, data_dir, materialize=False), length)


def momentum_backtest_job(spark: SparkSession, data_dir: str, top: int = 5, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return PF.momentum_backtest(_daily(spark, data_dir), top, benchmark)


def downturn_performance_job(spark: SparkSession, data_dir: str, depth: float = 0.1, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    return PF.downturn_performance(_daily(spark, data_dir), depth, benchmark)


def minimum_risk_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steadiest mix of the pairs in the newest snapshot."""
    return PF.minimum_risk_portfolio(_newest_universe(spark, data_dir), _daily(spark, data_dir))


def _newest_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = SN.latest_snapshot_rows(read_table(spark, data_dir, MARKET_SNAPSHOTS))
    return rows.filter(F.col("partition_date") == rows.agg(F.max("partition_date")).scalar())


def simulate_portfolio_job(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """What equal parts of the newest snapshot's pairs may gain or lose over ``horizon`` days."""
    return PF.simulate_outcomes(PF.basket_returns(_newest_universe(spark, data_dir), _daily(spark, data_dir)), horizon)


def ranking_effect_job(spark: SparkSession, data_dir: str, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    changes = SN.universe_changes(read_table(spark, data_dir, MARKET_SNAPSHOTS))
    return PF.ranking_effect(changes, _daily(spark, data_dir), benchmark=benchmark)


def forecast_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_volatility(M.hourly_returns(candle_series(spark, data_dir)))
