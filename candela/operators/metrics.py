"""Price index, returns, rolling volatility and beta over the candle series.

Every sequential step runs on ``(pair, time bucket)`` partitions with halo
rows (see :mod:`candela.operators.series`), so a pair with a very long history
is spread over many tasks and the results equal those of one window per pair.

Definitions follow the analytics job of the market pipeline:

* "N days" is a frame of the row and N preceding rows, whatever the gaps;
* divisions that are undefined (zero divisor, too few values) give null;
* beta is ``corr * sd_asset / sd_benchmark`` over the frame, where the
  correlation uses rows with both returns and each deviation its own values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.history import DEDUPE_HISTORY_SQL

BENCHMARK_ID = "BTC-USD"


# ---------------------------------------------------------------- price index

def price_index(candles: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each pair's close rebased to 100 at its own first candle.

    A null or zero first close makes the whole pair's index null.
    """
    rows = candles.withColumn(S.BUCKET, S.bucket_of(F.col("timestamp"), bucket_seconds))
    buckets = rows.groupBy("id", S.BUCKET).agg(F.min_by("close", "timestamp").alias("_bucket_first"))
    firsts = S.carry_forward(buckets, ["id"], "_bucket_first", "first", "first_close", include_current=True)
    return (rows.join(firsts.select("id", S.BUCKET, "first_close"), ["id", S.BUCKET], "inner")
            .select("id", "timestamp", "close",
                    (F.try_divide(F.col("close"), F.col("first_close")) * F.lit(100.0)).alias("price_index"),
                    "partition_date"))


PRICE_INDEX_SQL = f"""
WITH s AS ({DEDUPE_HISTORY_SQL})
SELECT id, timestamp, close,
       close / nullif(first_value(close) OVER (PARTITION BY id ORDER BY timestamp), 0) * 100 AS price_index,
       partition_date
FROM s
"""


# ---------------------------------------------------------------- volatility

def volatility_metrics(candles: DataFrame, n: int = 7,
                       bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rolling deviation, coefficient of variation and range of the close over
    the row and ``n`` preceding rows of the pair."""
    base = S.bucketed(candles.select("id", "timestamp", "close", "partition_date"), ["id"], "timestamp",
                      bucket_seconds)
    w = S.rows_frame(["id"], "timestamp", n)
    sd = F.stddev_samp("close").over(w)
    mean = F.avg("close").over(w)
    lo = F.min("close").over(w)
    hi = F.max("close").over(w)
    out = (S.with_preceding_rows(base, ["id"], "timestamp", n)
           .select("id", "timestamp", "close", "partition_date", S.HALO,
                   sd.alias(f"volatility_{n}d"),
                   F.try_divide(sd, mean).alias(f"coefficient_variation_{n}d"),
                   (F.try_divide(hi - lo, lo) * F.lit(100.0)).alias(f"price_range_{n}d"))
           .filter(~F.col(S.HALO)))
    return out.select("id", "timestamp", "close", f"volatility_{n}d", f"coefficient_variation_{n}d",
                      f"price_range_{n}d", "partition_date")


def volatility_metrics_sql(n: int = 7) -> str:
    frame = f"OVER (PARTITION BY id ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"
    return f"""
WITH s AS ({DEDUPE_HISTORY_SQL})
SELECT id, timestamp, close,
       stddev_samp(close) {frame} AS volatility_{n}d,
       stddev_samp(close) {frame} / nullif(avg(close) {frame}, 0) AS coefficient_variation_{n}d,
       (max(close) {frame} - min(close) {frame}) / nullif(min(close) {frame}, 0) * 100 AS price_range_{n}d,
       partition_date
FROM s
"""


VOLATILITY_METRICS_SQL = volatility_metrics_sql(7)


# ---------------------------------------------------------------- returns

def simple_returns(candles: DataFrame, order: str = "timestamp", prev_name: str = "prev_timestamp",
                   return_name: str = "simple_return", bucket: Column | None = None,
                   bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Return of each row against the pair's previous row, however far back.

    Rows without a previous row, or whose previous close is null, are dropped;
    the return is null when the close is null or the previous close is zero.
    """
    base = S.bucketed(candles, ["id"], order, bucket_seconds, bucket=bucket)
    local = S.local_window(["id"], order)
    rows = (S.with_preceding_rows(base, ["id"], order, 1)
            .withColumn(prev_name, F.lag(order).over(local))
            .withColumn("prev_close", F.lag("close").over(local))
            .filter(~F.col(S.HALO) & F.col(prev_name).isNotNull() & F.col("prev_close").isNotNull()))
    ret = F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close"))
    return S.drop_helpers(rows.withColumn(return_name, ret))


def hourly_returns(candles: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return (simple_returns(candles, bucket_seconds=bucket_seconds)
            .select("id", "timestamp", "prev_timestamp", "close", "prev_close", "simple_return"))


HOURLY_RETURNS_SQL = f"""
WITH s AS ({DEDUPE_HISTORY_SQL}),
l AS (SELECT id, timestamp, close,
             lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS prev_timestamp,
             lag(close) OVER (PARTITION BY id ORDER BY timestamp) AS prev_close
      FROM s)
SELECT id, timestamp, prev_timestamp, close, prev_close,
       (close - prev_close) / nullif(prev_close, 0) AS simple_return
FROM l WHERE prev_timestamp IS NOT NULL AND prev_close IS NOT NULL
"""


# ---------------------------------------------------------------- beta

def benchmark_matched(candles: DataFrame, benchmark: str = BENCHMARK_ID, order: str = "timestamp",
                      bucket: Column | None = None,
                      bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Returns of every pair joined to the benchmark's return at the same time.

    Unmatched rows are dropped; the benchmark matches itself. The benchmark
    side has one row per timestamp, so the join is an equi-join on time that
    adaptive execution broadcasts only when its measured size allows.
    """
    rets = simple_returns(candles, order=order, prev_name="_prev", return_name="daily_return",
                          bucket=bucket, bucket_seconds=bucket_seconds).drop("_prev", "prev_close")
    bench = rets.filter(F.col("id") == F.lit(benchmark)).select(order, F.col("daily_return").alias("btc_return"))
    return rets.join(bench, order, "inner")


def _pearson(y: str, x: str, w: Window) -> Column:
    """Pearson correlation over rows where both values are present; null when
    there are fewer than two such rows or either side is constant."""
    sxy = F.expr(f"regr_sxy({y}, {x})").over(w)
    sxx = F.expr(f"regr_sxx({y}, {x})").over(w)
    syy = F.expr(f"regr_syy({y}, {x})").over(w)
    den = F.sqrt(sxx * syy)
    return F.when(den > 0, F.try_divide(sxy, den))


def _beta(corr: Column, w: Window) -> Column:
    sd_r = F.stddev_samp("daily_return").over(w)
    sd_b = F.stddev_samp("btc_return").over(w)
    return corr * F.try_divide(sd_r, sd_b)


def rolling_beta(candles: DataFrame, n: int = 30, benchmark: str = BENCHMARK_ID,
                 bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rolling beta over the row and ``n`` preceding benchmark-matched rows."""
    return matched_beta(benchmark_matched(candles, benchmark, bucket_seconds=bucket_seconds), n, bucket_seconds)


def matched_beta(matched: DataFrame, n: int = 30, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Beta over frames of rows that already hold both returns (:func:`benchmark_matched`)."""
    base = S.bucketed(S.drop_helpers(matched), ["id"], "timestamp", bucket_seconds)
    w = S.rows_frame(["id"], "timestamp", n)
    corr = _pearson("daily_return", "btc_return", w)
    return (S.with_preceding_rows(base, ["id"], "timestamp", n)
            .withColumn(f"beta_{n}d", _beta(corr, w))
            .filter(~F.col(S.HALO))
            .select("id", "timestamp", "close", "daily_return", "btc_return", f"beta_{n}d", "partition_date"))


def rolling_correlation(candles: DataFrame, n: int = 30, benchmark: str = BENCHMARK_ID,
                        bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rolling correlation of each pair's returns with the benchmark's, on the
    rows and frame of :func:`rolling_beta`."""
    matched = benchmark_matched(candles, benchmark, bucket_seconds=bucket_seconds)
    base = S.bucketed(S.drop_helpers(matched), ["id"], "timestamp", bucket_seconds)
    w = S.rows_frame(["id"], "timestamp", n)
    return (S.with_preceding_rows(base, ["id"], "timestamp", n)
            .withColumn(f"correlation_{n}d", _pearson("daily_return", "btc_return", w))
            .filter(~F.col(S.HALO))
            .select("id", "timestamp", "daily_return", "btc_return", f"correlation_{n}d"))


def matched_sql(benchmark: str = BENCHMARK_ID) -> str:
    return f"""
WITH s AS ({DEDUPE_HISTORY_SQL}),
l AS (SELECT id, timestamp, close, partition_date,
             lag(close) OVER (PARTITION BY id ORDER BY timestamp) AS prev_close
      FROM s),
r AS (SELECT id, timestamp, close, partition_date,
             (close - prev_close) / nullif(prev_close, 0) AS daily_return
      FROM l WHERE prev_close IS NOT NULL),
m AS (SELECT r.*, b.daily_return AS btc_return
      FROM r JOIN (SELECT timestamp, daily_return FROM r WHERE id = '{benchmark}') b USING (timestamp))
"""


def corr_sql(frame: str) -> str:
    return (f"CASE WHEN regr_sxx(daily_return, btc_return) {frame} * regr_syy(daily_return, btc_return) {frame} > 0 "
            f"THEN regr_sxy(daily_return, btc_return) {frame} / sqrt(regr_sxx(daily_return, btc_return) {frame} "
            f"* regr_syy(daily_return, btc_return) {frame}) END")


def rolling_beta_sql(n: int = 30, benchmark: str = BENCHMARK_ID) -> str:
    frame = f"OVER (PARTITION BY id ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"
    return matched_sql(benchmark) + f"""
SELECT id, timestamp, close, daily_return, btc_return,
       ({corr_sql(frame)}) * (stddev_samp(daily_return) {frame} / nullif(stddev_samp(btc_return) {frame}, 0)) AS beta_{n}d,
       partition_date
FROM m
"""


def rolling_correlation_sql(n: int = 30, benchmark: str = BENCHMARK_ID) -> str:
    frame = f"OVER (PARTITION BY id ORDER BY timestamp ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"
    return matched_sql(benchmark) + f"""
SELECT id, timestamp, daily_return, btc_return, {corr_sql(frame)} AS correlation_{n}d
FROM m
"""


ROLLING_BETA_SQL = rolling_beta_sql(30)
ROLLING_CORRELATION_SQL = rolling_correlation_sql(30)


# ---------------------------------------------------------------- daily readings

def daily_beta(daily: DataFrame, n: int = 30, benchmark: str = BENCHMARK_ID, bucket_days: int = 364) -> DataFrame:
    """Rolling beta on daily closes (``id, day, close``), ordered by day."""
    bucket = S.bucket_of_day(F.col("day"), bucket_days)
    matched = benchmark_matched(daily.select("id", "day", "close"), benchmark, order="day", bucket=bucket)
    base = S.bucketed(S.drop_helpers(matched), ["id"], "day", bucket=S.bucket_of_day(F.col("day"), bucket_days))
    w = S.rows_frame(["id"], "day", n)
    corr = _pearson("daily_return", "btc_return", w)
    return (S.with_preceding_rows(base, ["id"], "day", n)
            .withColumn(f"beta_{n}d", _beta(corr, w))
            .filter(~F.col(S.HALO))
            .select("id", "day", "close", "daily_return", "btc_return", f"beta_{n}d"))


DAILY_BETA_SQL = f"""
WITH s AS ({DEDUPE_HISTORY_SQL}),
d AS (SELECT id, CAST(timezone('UTC', timestamp) AS DATE) AS day, arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS close
      FROM s GROUP BY 1, 2 HAVING count(close) > 0),
l AS (SELECT id, day, close, lag(close) OVER (PARTITION BY id ORDER BY day) AS prev_close,
             row_number() OVER (PARTITION BY id ORDER BY day) AS k FROM d),
r AS (SELECT id, day, close, (close - prev_close) / nullif(prev_close, 0) AS daily_return
      FROM l WHERE k > 1 AND prev_close IS NOT NULL),
m AS (SELECT r.*, b.daily_return AS btc_return
      FROM r JOIN (SELECT day, daily_return FROM r WHERE id = 'BTC-USD') b USING (day))
SELECT id, day, close, daily_return, btc_return,
       ({corr_sql("OVER (PARTITION BY id ORDER BY day ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)")})
       * (stddev_samp(daily_return) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)
          / nullif(stddev_samp(btc_return) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN 30 PRECEDING AND CURRENT ROW), 0))
       AS beta_30d
FROM m
"""


# ---------------------------------------------------------------- whole-history statistics

def ols_beta(matched: DataFrame) -> DataFrame:
    """Least-squares beta and alpha of each pair's returns on the benchmark's."""
    both = matched.filter(F.col("daily_return").isNotNull() & F.col("btc_return").isNotNull())
    g = both.groupBy("id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.covar_samp("daily_return", "btc_return").alias("_cov"),
        F.var_samp("btc_return").alias("_var"),
        F.avg("daily_return").alias("_mr"), F.avg("btc_return").alias("_mb"))
    beta = F.when((F.col("observations") >= 2) & (F.col("_var") > 0), F.try_divide(F.col("_cov"), F.col("_var")))
    return (g.withColumn("beta", beta)
            .withColumn("alpha", F.col("_mr") - F.col("beta") * F.col("_mb"))
            .select("id", "observations", "beta", "alpha"))


OLS_BETA_SQL = matched_sql() + """
SELECT id, count(*) AS observations,
       CASE WHEN count(*) >= 2 AND var_samp(btc_return) > 0 THEN covar_samp(daily_return, btc_return) / var_samp(btc_return) END AS beta,
       avg(daily_return) - (CASE WHEN count(*) >= 2 AND var_samp(btc_return) > 0 THEN covar_samp(daily_return, btc_return) / var_samp(btc_return) END) * avg(btc_return) AS alpha
FROM m WHERE daily_return IS NOT NULL AND btc_return IS NOT NULL
GROUP BY id
"""


QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 5%, 50%, 95% and 99% quantiles of each pair's returns.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partially aggregated before the shuffle and a large pair costs no more
    memory than a small one. Rank error is at most ``n / accuracy``.
    """
    r = returns.filter(F.col("simple_return").isNotNull())
    g = r.groupBy("id").agg(F.count(F.lit(1)).alias("n"),
                            F.percentile_approx("simple_return", list(QUANTILES), accuracy).alias("_q"))
    names = ["q01", "q05", "q50", "q95", "q99"]
    return g.select("id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


# ---------------------------------------------------------------- exponentially weighted volatility

def ewma_volatility(returns: DataFrame, lam: float = 0.94, bucket_seconds: int | None = None) -> DataFrame:
    """Recursive exponentially weighted volatility of each pair's returns.

    ``v1 = r1^2`` and ``vk = lam * v(k-1) + (1 - lam) * rk^2``. Rows are cut
    into units: time buckets, split further every ``max_rows`` rows so that
    ``lam ** -rows`` stays far from overflow. Within a unit the recursion has
    the closed form of a discounted running sum; the state entering each unit
    folds the summaries of the earlier units, limited to those whose weight
    has not yet underflowed to zero, so the carry reads a bounded number of
    unit rows whatever the history length.
    """
    if not 0.0 < lam < 1.0:
        raise ValueError("lam must lie strictly between 0 and 1")
    decay = -math.log(lam)
    max_rows = max(1, int(600 / decay))
    r = returns.filter(F.col("simple_return").isNotNull()).select("id", "timestamp", "simple_return")
    series = S.number_rows(r, ["id"], "timestamp", bucket_seconds or S.DEFAULT_BUCKET_SECONDS)
    lam_c = F.lit(lam)
    sub = F.floor((F.col(S.LOCAL_POS) - 1) / F.lit(max_rows)).cast("bigint")
    unit = ["id", S.BUCKET, "_sub"]
    local = (Window.partitionBy(*unit).orderBy("timestamp")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (series.rows
            .withColumn("_sub", sub)
            .withColumn("_upos", F.col(S.LOCAL_POS) - F.col("_sub") * max_rows)
            .withColumn("_uoff", F.col(S.OFFSET) + F.col("_sub") * max_rows)
            .withColumn("_x", F.col("simple_return") * F.col("simple_return"))
            .withColumn("_acc", F.sum(F.col("_x") * F.pow(lam_c, -F.col("_upos"))).over(local))
            .withColumn("_local", F.col("_acc") * F.pow(lam_c, F.col("_upos"))))
    # Per unit: rows, rows before it, the discounted sum at its last row, and
    # the first squared return of the pair (present in the pair's first unit).
    ends = rows.groupBy(*unit).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_uoff").alias("_off"),
        F.max_by("_local", "_upos").alias("_end"),
        F.min_by("_x", S.POS).alias("_first_x"))
    horizon = int(800 / decay) + 1
    w = (Window.partitionBy("id").orderBy(F.col("_off"))
         .rangeBetween(-(2 * horizon + max_rows), -1))
    first_x = F.first("_first_x").over(Window.partitionBy("id").orderBy("_off")
                                       .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prior = F.array_sort(F.collect_list(F.struct(F.col("_off"), F.col("_n"), F.col("_end"))).over(w))
    carry = ends.withColumn("_prior", prior).withColumn("_v0", first_x)
    start = F.when(F.coalesce(F.get(F.col("_prior"), 0).getField("_off"), F.lit(0)) == 0, F.col("_v0")).otherwise(F.lit(0.0))
    fold = F.aggregate(F.col("_prior"), start,
                       lambda acc, e: acc * F.pow(lam_c, e.getField("_n")) + (1 - lam_c) * e.getField("_end"))
    carry = carry.withColumn("_v_in", F.when(F.col("_off") == 0, F.col("_v0")).otherwise(fold))
    out = (rows.join(carry.select(*unit, "_v_in"), unit, "inner")
           .withColumn("ewma_volatility",
                       F.sqrt(F.pow(lam_c, F.col("_upos")) * F.col("_v_in") + (1 - lam_c) * F.col("_local"))))
    return out.select("id", "timestamp", "simple_return", "ewma_volatility")


# ---------------------------------------------------------------- drawdown

def max_drawdown(candles: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS,
                 with_peak_close: bool = False) -> DataFrame:
    """Largest fall from a running peak close per pair, with peak and trough times.

    Only closes that are numbers above 0 count; NaN is none.
    """
    pos = candles.filter((F.col("close") > 0) & ~F.isnan("close")).select("id", "timestamp", "close")
    rows = pos.withColumn(S.BUCKET, S.bucket_of(F.col("timestamp"), bucket_seconds))
    # The peak is a (close, -micros) struct: the larger close, then the earlier time.
    mark = F.struct(F.col("close").alias("p"), (-F.unix_micros("timestamp")).alias("t"))
    buckets = rows.groupBy("id", S.BUCKET).agg(F.max(mark).alias("_bucket_peak"))
    carried = S.carry_forward(buckets, ["id"], "_bucket_peak", "max", "_peak_in")
    local = Window.partitionBy("id", S.BUCKET).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.when(F.col("_peak_in").isNull(), F.col("_local_peak")).otherwise(
        F.greatest(F.col("_peak_in"), F.col("_local_peak")))
    dd = (rows.join(carried.select("id", S.BUCKET, "_peak_in"), ["id", S.BUCKET], "inner")
          .withColumn("_local_peak", F.max(mark).over(local))
          .withColumn("_peak", peak)
          .withColumn("_dd", F.lit(1.0) - F.col("close") / F.col("_peak.p")))
    worst = F.max(F.struct(F.col("_dd"), (-F.unix_micros("timestamp")).alias("_nt"),
                           F.col("timestamp").alias("_trough"), F.col("_peak.t").alias("_pt"),
                           F.col("_peak.p").alias("_pv")))
    g = dd.groupBy("id").agg(worst.alias("_w"))
    has = F.col("_w._dd") > 0
    out = g.select("id", F.col("_w._dd").alias("max_drawdown"),
                   F.when(has, F.timestamp_micros(-F.col("_w._pt"))).alias("peak_timestamp"),
                   F.when(has, F.col("_w._trough")).alias("trough_timestamp"),
                   F.when(has, F.col("_w._pv")).alias("peak_close"))
    return out if with_peak_close else out.drop("peak_close")


def drawdown_recovery(candles: DataFrame, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """When each pair regained the peak before its largest drawdown.

    ``recovery_timestamp`` is the first candle after the trough whose close is
    at least that peak; ``recovery_hours`` counts whole hours from the trough.
    Both are null while the pair has not recovered, or when it never fell.
    The per-pair drawdown table meets the candles in a join that adaptive
    execution broadcasts when small and splits when one pair dominates; the
    first recovery is a grouped minimum, partially aggregated per task.
    """
    worst = max_drawdown(candles, bucket_seconds, with_peak_close=True)
    after = (candles.filter((F.col("close") > 0) & ~F.isnan("close")).select("id", "timestamp", "close")
             .join(worst.filter(F.col("trough_timestamp").isNotNull())
                   .select("id", "trough_timestamp", "peak_close"), "id", "inner")
             .filter((F.col("timestamp") > F.col("trough_timestamp")) & (F.col("close") >= F.col("peak_close"))))
    first = after.groupBy("id").agg(F.min("timestamp").alias("recovery_timestamp"))
    hours = F.floor((F.unix_micros("recovery_timestamp") - F.unix_micros("trough_timestamp"))
                    / F.lit(3_600_000_000)).cast("bigint")
    return (worst.join(first, "id", "left")
            .select("id", "max_drawdown", "peak_timestamp", "trough_timestamp", "recovery_timestamp",
                    hours.alias("recovery_hours")))


MAX_DRAWDOWN_SQL = f"""
WITH s AS ({DEDUPE_HISTORY_SQL}),
p AS (SELECT id, timestamp, close,
             max(close) OVER (PARTITION BY id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS peak
      FROM s WHERE close > 0 AND NOT isnan(close)),
d AS (SELECT *, 1 - close / peak AS dd FROM p),
m AS (SELECT id, max(dd) AS max_drawdown FROM d GROUP BY id),
t AS (SELECT d.id, min(d.timestamp) AS trough_timestamp, arg_min(d.peak, d.timestamp) AS peak_value
      FROM d JOIN m ON d.id = m.id AND d.dd = m.max_drawdown GROUP BY d.id)
SELECT m.id, m.max_drawdown,
       CASE WHEN m.max_drawdown > 0 THEN (SELECT min(p2.timestamp) FROM p p2 WHERE p2.id = m.id AND p2.close = t.peak_value AND p2.timestamp <= t.trough_timestamp) END AS peak_timestamp,
       CASE WHEN m.max_drawdown > 0 THEN t.trough_timestamp END AS trough_timestamp
FROM m JOIN t ON m.id = t.id
"""


# ---------------------------------------------------------------- latest readings and leaderboards

def latest_per_id(df: DataFrame, order: str = "timestamp") -> DataFrame:
    """The row with the greatest ``order`` value of each id (one grouped max)."""
    cols = [c for c in df.columns if c != "id"]
    pick = F.max_by(F.struct(*cols), F.col(order)).alias("_r")
    return df.groupBy("id").agg(pick).select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def rank_desc_nulls_unranked(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank``: 1, 2, 3 by ``value`` descending, ties by id; null values get no rank.

    The input has one row per pair, so the global ordering window sorts a table
    whose size is the number of pairs.
    """
    w = Window.orderBy(F.col(value).desc(), F.col("id").asc())
    ranked = df.filter(F.col(value).isNotNull()).withColumn("rank", F.row_number().over(w).cast("bigint"))
    unranked = df.filter(F.col(value).isNull()).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(unranked)


def period_returns(candles: DataFrame, days: int = 365, as_of: Column | None = None) -> DataFrame:
    """Each pair's return over ``(as_of - days, as_of]``, ranked best first."""
    c = candles.filter(F.col("close").isNotNull())
    bound = candles.agg(F.max("timestamp")).scalar() if as_of is None else as_of
    inside = c.filter((F.col("timestamp") <= bound) &
                      (F.col("timestamp") > bound - F.make_interval(days=F.lit(days))))
    g = inside.groupBy("id").agg(
        F.min_by(F.struct("timestamp", "close"), "timestamp").alias("_f"),
        F.max_by(F.struct("timestamp", "close"), "timestamp").alias("_l"))
    out = g.select("id", F.col("_f.timestamp").alias("first_timestamp"), F.col("_f.close").alias("first_close"),
                   F.col("_l.timestamp").alias("last_timestamp"), F.col("_l.close").alias("last_close"))
    out = out.withColumn("period_return", F.try_divide(F.col("last_close"), F.col("first_close")) - F.lit(1.0))
    return rank_desc_nulls_unranked(out, "period_return")
