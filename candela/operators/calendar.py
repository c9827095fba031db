"""Volatility and beta over true calendar windows of 1, 7 and 30 days.

A range frame of 30 days over hourly candles holds about 720 rows, and Spark
re-aggregates a sliding frame from scratch for every row, so the native
window costs rows x 720 aggregate updates per statistic. Here each
``(pair, time bucket)`` group, extended with the rows of the preceding 30 days
(see :func:`candela.operators.series.with_span_halo`), is handed to numpy as
one Arrow table.
Each frame is gathered into a row of a NaN-padded matrix (in blocks of rows,
so memory stays bounded) and reduced with two-pass formulas, which keeps the
result exact even when an outlier leaves the frame, unlike running add/remove
updates. Groups are bounded by the bucket length, whatever the pair's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candela.operators import metrics as M
from candela.operators import series as S

HORIZON_DAYS = (1, 7, 30)


_BLOCK = 256
# Cells per padded frame matrix (about 32 MB of doubles), whatever the density.
_CELLS = 4_000_000


def _frame_starts(at: np.ndarray, span: int) -> np.ndarray:
    """Index of the first row at or after ``t - span`` for every row ``t``."""
    return np.searchsorted(at, at - span, side="left")


def _frames(values: np.ndarray, starts: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Rows ``lo..hi-1`` as a 2-D array of their frame's values, NaN-padded."""
    rows = np.arange(lo, hi)
    width = int((rows - starts[lo:hi]).max()) + 1
    pos = rows[:, None] - np.arange(width - 1, -1, -1)[None, :]
    inside = pos >= starts[lo:hi, None]
    out = np.full(pos.shape, np.nan)
    out[inside] = values[pos[inside]]
    return out


def _blocks(starts: np.ndarray, first: int, total: int):
    """Row ranges whose padded frame matrix stays under ``_CELLS`` cells."""
    lo = first
    while lo < total:
        hi = min(lo + _BLOCK, total)
        width = int((np.arange(lo, hi) - starts[lo:hi]).max()) + 1
        hi = min(hi, lo + max(1, _CELLS // width))
        yield lo, hi
        lo = hi


def _moments(x: np.ndarray):
    """Count, mean and sample variance of each row's non-NaN values, two-pass.

    A frame whose values are all equal has variance exactly 0, as a streaming
    update would give, rather than a rounding residue.
    """
    n = np.sum(~np.isnan(x), axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.nansum(x, axis=1) / n
        dev = x - mean[:, None]
        var = np.nansum(dev * dev, axis=1) / (n - 1)
        flat = np.nanmax(np.where(np.isnan(x), -np.inf, x), axis=1) == np.nanmin(np.where(np.isnan(x), np.inf, x), axis=1)
    var = np.where(n >= 2, np.where(flat, 0.0, var), np.nan)
    return n, mean, var, dev


# Halo rows are copies from the previous bucket, so they are all older than the
# group's own rows: after sorting by time the own rows form a suffix, and only
# that suffix needs frames.


def _values(group: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column's values, with NaN for null and for non-finite ones, and which of them are not null."""
    column = group.column(name)
    values = np.asarray(column.fill_null(np.nan), dtype=float)
    return np.where(np.isfinite(values), values, np.nan), np.asarray(column.is_valid())


def _held(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flagged rows each row's frame holds."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[1:] - total[starts]


def _own_rows(group: pa.Table) -> tuple[pa.Table, np.ndarray, int]:
    """The group in time order, its times in microseconds, and where its own rows begin."""
    group = group.sort_by("timestamp")
    own = ~np.asarray(group.column(S.HALO))
    return group, np.asarray(group.column("timestamp").cast(pa.int64())), int(np.argmax(own)) if own.any() else len(own)


def _defined(values: np.ndarray, undefined: np.ndarray, broken: np.ndarray, first: int) -> pa.Array:
    """Results of the rows from ``first``: null where undefined, NaN where the frame holds a non-finite value."""
    return pa.array(np.where(broken, np.nan, values)[first:], mask=undefined[first:], from_pandas=False)


def _volatility_group(days: tuple[int, ...]):
    def run(group: pa.Table) -> pa.Table:
        group, at, first = _own_rows(group)
        close, present = _values(group, "close")
        out = {c: group.column(c).slice(first) for c in ("id", "timestamp", "close")}
        deviations, variations = {}, {}
        for d in days:
            starts = _frame_starts(at, d * S.DAY_SECONDS * 1_000_000)
            sd, mean = np.full(len(at), np.nan), np.full(len(at), np.nan)
            for lo, hi in _blocks(starts, first, len(at)):
                _, mean[lo:hi], var, _ = _moments(_frames(close, starts, lo, hi))
                sd[lo:hi] = np.sqrt(var)
            few, broken = _held(present, starts) < 2, _held(present & np.isnan(close), starts) > 0
            deviations[f"volatility_{d}d"] = _defined(sd, few, broken, first)
            with np.errstate(invalid="ignore", divide="ignore"):
                variations[f"coefficient_variation_{d}d"] = _defined(sd / mean, few | (~broken & (mean == 0)), broken, first)
        return pa.table(out | deviations | variations)
    return run


def multi_horizon_volatility(candles: DataFrame, days: tuple[int, ...] = HORIZON_DAYS) -> DataFrame:
    """Sample deviation and coefficient of variation of the non-null closes in
    ``[t - d days, t]`` for each candle; null with fewer than two closes, NaN
    when one of them is not finite."""
    span = max(days) * S.DAY_SECONDS
    rows = S.with_span_halo(candles.select("id", "timestamp", "close"), ["id"], "timestamp", span,
                            bucket_seconds=4 * span)
    cols = ", ".join([f"volatility_{d}d double" for d in days] + [f"coefficient_variation_{d}d double" for d in days])
    schema = f"id string, timestamp timestamp, close double, {cols}"
    return rows.groupBy("id", S.BUCKET).applyInArrow(_volatility_group(days), schema)


def _beta_group(days: tuple[int, ...]):
    def run(group: pa.Table) -> pa.Table:
        group, at, first = _own_rows(group)
        (r, has_r), (b, has_b) = _values(group, "daily_return"), _values(group, "btc_return")
        both = has_r & has_b
        finite = ~np.isnan(r) & ~np.isnan(b)
        rp, bp = np.where(finite, r, np.nan), np.where(finite, b, np.nan)
        out = {c: group.column(c).slice(first) for c in ("id", "timestamp", "daily_return", "btc_return")}
        for d in days:
            starts = _frame_starts(at, d * S.DAY_SECONDS * 1_000_000)
            beta, flat = np.full(len(at), np.nan), np.zeros(len(at), bool)
            for lo, hi in _blocks(starts, first, len(at)):
                n, _, var_rp, dev_r = _moments(_frames(rp, starts, lo, hi))
                _, _, var_bp, dev_b = _moments(_frames(bp, starts, lo, hi))
                _, _, var_r, _ = _moments(_frames(r, starts, lo, hi))
                _, _, var_b, _ = _moments(_frames(b, starts, lo, hi))
                with np.errstate(invalid="ignore", divide="ignore"):
                    cov = np.nansum(dev_r * dev_b, axis=1) / (n - 1)
                    corr = np.clip(cov / np.sqrt(var_rp * var_bp), -1.0, 1.0)
                    beta[lo:hi] = corr * np.sqrt(var_r) / np.sqrt(var_b)
                flat[lo:hi] = (var_rp == 0) | (var_bp == 0) | (var_b == 0)
            broken = _held((has_r & np.isnan(r)) | (has_b & np.isnan(b)), starts) > 0
            out[f"beta_{d}d"] = _defined(beta, (_held(both, starts) < 2) | (~broken & flat), broken, first)
        return pa.table(out)
    return run


def multi_horizon_beta(candles: DataFrame, days: tuple[int, ...] = HORIZON_DAYS,
                       benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    """Beta against the benchmark over ``[t - d days, t]`` of benchmark-matched
    rows: Pearson correlation over rows with both returns, times the ratio of
    each return's own sample deviation."""
    span = max(days) * S.DAY_SECONDS
    matched = S.drop_helpers(M.benchmark_matched(candles, benchmark)).select(
        "id", "timestamp", "daily_return", "btc_return")
    rows = S.with_span_halo(matched, ["id"], "timestamp", span, bucket_seconds=4 * span)
    cols = ", ".join(f"beta_{d}d double" for d in days)
    schema = f"id string, timestamp timestamp, daily_return double, btc_return double, {cols}"
    return rows.groupBy("id", S.BUCKET).applyInArrow(_beta_group(days), schema)


def multi_horizon_volatility_sql(days: tuple[int, ...] = HORIZON_DAYS) -> str:
    parts = []
    for d in days:
        frame = (f"OVER (PARTITION BY id ORDER BY epoch_us(timestamp) RANGE BETWEEN {d * 86400 * 1000000} "
                 f"PRECEDING AND CURRENT ROW)")
        parts.append((f"stddev_samp(close) {frame} AS volatility_{d}d",
                      f"stddev_samp(close) {frame} / nullif(avg(close) {frame}, 0) AS coefficient_variation_{d}d"))
    cols = ", ".join([p[0] for p in parts] + [p[1] for p in parts])
    return f"WITH s AS ({M.DEDUPE_HISTORY_SQL}) SELECT id, timestamp, close, {cols} FROM s"


MULTI_HORIZON_VOLATILITY_SQL = multi_horizon_volatility_sql()


def multi_horizon_beta_sql(days: tuple[int, ...] = HORIZON_DAYS, benchmark: str = M.BENCHMARK_ID) -> str:
    cols = []
    for d in days:
        frame = (f"OVER (PARTITION BY id ORDER BY epoch_us(timestamp) RANGE BETWEEN {d * 86400 * 1000000} "
                 f"PRECEDING AND CURRENT ROW)")
        cols.append(f"({M.corr_sql(frame)}) * (stddev_samp(daily_return) {frame} / "
                    f"nullif(stddev_samp(btc_return) {frame}, 0)) AS beta_{d}d")
    return M.matched_sql(benchmark) + f"SELECT id, timestamp, daily_return, btc_return, {', '.join(cols)} FROM m"


MULTI_HORIZON_BETA_SQL = multi_horizon_beta_sql()
