"""Further reports over the candle series and the daily universe.

* ``rolling_sharpe``: mean over deviation of a pair's returns on the same row
  frames as the rolling volatility, a risk-adjusted view beside the beta.
* ``hour_of_day_profile``: how each pair's hourly returns behave by UTC hour.
* ``universe_index``: a traded-value-weighted index of the daily top universe,
  the market line to compare single pairs against.
* ``beta_regimes``: how often each pair's rolling beta sat above 1 (amplifying
  the benchmark) or below 0 (moving against it) over a trailing period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.history import DAILY_CLOSE_SQL
from candela.operators.metrics import HOURLY_RETURNS_SQL, ROLLING_BETA_SQL
from candela.operators.snapshots import VOLUME_SHARE_HISTORY_SQL


def rolling_sharpe(returns: DataFrame, n: int = 30, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean, sample deviation and their ratio of the non-null returns over the
    return row and ``n`` preceding return rows of the pair."""
    base = S.bucketed(returns.select("id", "timestamp", "simple_return"), ["id"], "timestamp", bucket_seconds)
    w = S.rows_frame(["id"], "timestamp", n)
    mean = F.avg("simple_return").over(w)
    sd = F.stddev_samp("simple_return").over(w)
    return (S.with_preceding_rows(base, ["id"], "timestamp", n)
            .select("id", "timestamp", "simple_return", S.HALO,
                    mean.alias(f"mean_return_{n}d"), sd.alias(f"return_volatility_{n}d"),
                    F.when(sd > 0, F.try_divide(mean, sd)).alias(f"sharpe_{n}d"))
            .filter(~F.col(S.HALO)).drop(S.HALO))


def rolling_sharpe_sql(n: int = 30) -> str:
    frame = f"OVER (PARTITION BY id ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"
    return f"""
WITH r AS ({HOURLY_RETURNS_SQL})
SELECT id, timestamp, simple_return,
       avg(simple_return) {frame} AS mean_return_{n}d,
       stddev_samp(simple_return) {frame} AS return_volatility_{n}d,
       CASE WHEN stddev_samp(simple_return) {frame} > 0
            THEN avg(simple_return) {frame} / stddev_samp(simple_return) {frame} END AS sharpe_{n}d
FROM r
"""


ROLLING_SHARPE_SQL = rolling_sharpe_sql(30)


def hour_of_day_profile(returns: DataFrame) -> DataFrame:
    """Per pair and UTC hour of day: count, mean, deviation and mean absolute
    value of the non-null hourly returns."""
    r = returns.filter(F.col("simple_return").isNotNull()).withColumn("hour", F.hour("timestamp"))
    return r.groupBy("id", "hour").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("simple_return").alias("mean_return"),
        F.stddev_samp("simple_return").alias("return_volatility"),
        F.avg(F.abs("simple_return")).alias("mean_abs_return"))


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH r AS ({HOURLY_RETURNS_SQL})
SELECT id, CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour, count(*) AS returns, avg(simple_return) AS mean_return,
       stddev_samp(simple_return) AS return_volatility, avg(abs(simple_return)) AS mean_abs_return
FROM r WHERE simple_return IS NOT NULL
GROUP BY 1, 2
"""


def universe_index(shares: DataFrame, daily: DataFrame, base: float = 100.0) -> DataFrame:
    """Traded-value-weighted index of the daily top universe.

    On each snapshot date ``d`` the universe's return is the share-weighted
    mean of its pairs' close-to-close returns from day ``d - 1`` to ``d``
    (daily closes; pairs without both closes are left out and the shares
    renormalised). The level starts at ``base`` on the first snapshot date and
    compounds; a date without any usable return keeps the level.

    ``shares`` has ``partition_date, id, volume_share``; ``daily`` has
    ``id, day, close``. The compounding window runs over one row per snapshot
    date, a calendar-sized table.
    """
    prev = daily.select("id", F.date_add("day", 1).alias("day"), F.col("close").alias("_prev_close"))
    rets = (daily.join(prev, ["id", "day"], "inner")
            .select("id", F.col("day").alias("partition_date"),
                    F.try_divide(F.col("close") - F.col("_prev_close"), F.col("_prev_close")).alias("_r")))
    weighted = (shares.join(rets, ["partition_date", "id"], "left")
                .withColumn("_w", F.when(F.col("_r").isNotNull(), F.col("volume_share"))))
    per_date = weighted.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("_w").alias("priced_pairs"),
        F.try_divide(F.sum(F.col("_w") * F.col("_r")), F.sum("_w")).alias("universe_return"))
    order = Window.orderBy("partition_date")
    first = F.row_number().over(order) == 1
    growth = F.when(first | F.col("universe_return").isNull(), F.lit(0.0)).otherwise(F.log1p("universe_return"))
    running = Window.orderBy("partition_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_date.withColumn("_g", growth)
            .withColumn("index_level", F.lit(base) * F.exp(F.sum("_g").over(running)))
            .select("partition_date", "pairs", "priced_pairs", "universe_return", "index_level"))


UNIVERSE_INDEX_SQL = f"""
WITH sh AS ({VOLUME_SHARE_HISTORY_SQL}),
d AS ({DAILY_CLOSE_SQL}),
r AS (SELECT a.id, a.day AS partition_date, (a.close - b.close) / nullif(b.close, 0) AS r
      FROM d a JOIN d b ON a.id = b.id AND a.day = b.day + INTERVAL 1 DAY),
w AS (SELECT sh.partition_date, sh.id, sh.volume_share, r.r,
             CASE WHEN r.r IS NOT NULL THEN sh.volume_share END AS w
      FROM sh LEFT JOIN r ON sh.partition_date = r.partition_date AND sh.id = r.id),
p AS (SELECT partition_date, count(*) AS pairs, count(w) AS priced_pairs,
             sum(w * r) / nullif(sum(w), 0) AS universe_return
      FROM w GROUP BY partition_date),
g AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY partition_date) = 1 OR universe_return IS NULL THEN 0.0
                     ELSE ln(1 + universe_return) END AS g FROM p)
SELECT partition_date, pairs, priced_pairs, universe_return,
       100.0 * exp(sum(g) OVER (ORDER BY partition_date ROWS UNBOUNDED PRECEDING)) AS index_level
FROM g
"""


# Betas within this distance of 1 or 0 count as equal to it: a pair that moves
# exactly with the benchmark computes to 1 only up to rounding.
BETA_TOLERANCE = 1e-9


def beta_regimes(beta: DataFrame, days: int = 365, column: str = "beta_30d") -> DataFrame:
    """Per pair, over rolling-beta rows in ``(latest - days, latest]``: rows,
    rows with a defined beta, and the shares of those above 1 and below 0
    (beyond a rounding tolerance).

    ``latest`` is the newest timestamp of the beta table; one grouped
    aggregate, partially aggregated per task.
    """
    latest = beta.agg(F.max("timestamp")).scalar()
    inside = beta.filter((F.col("timestamp") <= latest) &
                         (F.col("timestamp") > latest - F.make_interval(days=F.lit(days))))
    defined = F.col(column).isNotNull()
    g = inside.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(defined).alias("defined"),
        F.count_if(F.col(column) > 1 + BETA_TOLERANCE).alias("_above"),
        F.count_if(F.col(column) < -BETA_TOLERANCE).alias("_below"),
        F.avg(column).alias("mean_beta"))
    return g.select("id", "rows", "defined", "mean_beta",
                    F.try_divide(F.col("_above"), F.col("defined")).alias("share_above_one"),
                    F.try_divide(F.col("_below"), F.col("defined")).alias("share_below_zero"))


BETA_REGIMES_SQL = f"""
WITH b AS ({ROLLING_BETA_SQL}),
w AS (SELECT * FROM b WHERE timestamp <= (SELECT max(timestamp) FROM b)
      AND epoch_us(timestamp) > (SELECT epoch_us(max(timestamp)) FROM b) - 365 * 86400 * 1000000::BIGINT)
SELECT id, count(*) AS rows, count(beta_30d) AS defined, avg(beta_30d) AS mean_beta,
       count(*) FILTER (WHERE beta_30d > 1 + 1e-9) / nullif(count(beta_30d), 0) AS share_above_one,
       count(*) FILTER (WHERE beta_30d < -1e-9) / nullif(count(beta_30d), 0) AS share_below_zero
FROM w GROUP BY id
"""
