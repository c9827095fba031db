"""Per-pair time series split into time buckets.

A window partitioned by pair alone sends a pair's whole history to one task.
One pair can hold a large share of all candles (the benchmark pair does), so
every sequential computation here runs on ``(key, time bucket)`` partitions
instead and stays exact:

* frames of the previous ``n`` rows borrow the last ``n`` rows before each
  bucket ("halo" rows), collected by a small window over bucket tails;
* rows that need a global position per key (the EWMA recursion) get it from
  per-bucket counts and a running offset over the bucket table;
* calendar frames of a fixed span borrow the rows of the preceding span, by
  copying each row into the following bucket(s) it can reach;
* running values over the whole history (first close, running peak) combine a
  per-bucket summary, carried forward over the bucket table, with the local
  running value.

Only bucket-level tables are ever ordered by key alone: one row per key and
bucket, or the few tail rows of each bucket. Their size is bounded by the time
span covered, not by the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
DEFAULT_BUCKET_SECONDS = 28 * DAY_SECONDS

BUCKET = "_bucket"
LOCAL_POS = "_local_pos"
BUCKET_ROWS = "_bucket_rows"
OFFSET = "_offset"
POS = "_pos"
HALO = "_halo"

HELPER_COLUMNS = [BUCKET, LOCAL_POS, BUCKET_ROWS, OFFSET, POS, HALO, "_kind", "_rev"]


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-length time bucket holding ``ts``."""
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds)).cast("bigint")


def bucket_of_day(day: Column, bucket_days: int) -> Column:
    """Index of the fixed-length bucket of whole days holding a date."""
    return F.floor(F.unix_date(day) / F.lit(bucket_days)).cast("bigint")


@dataclass
class BucketedSeries:
    """Rows of keyed series numbered in order, with their bucket table."""

    rows: DataFrame
    buckets: DataFrame
    keys: list[str]
    order: str


def number_rows(df: DataFrame, keys: list[str], order: str,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, bucket: Column | None = None) -> BucketedSeries:
    """Give each row its 1-based position within its key, ordered by ``order``.

    ``order`` must be unique within a key. ``bucket`` overrides the time bucket
    (for series ordered by date, for example). The rows are shuffled once, by
    ``(key, bucket)``; the running offsets come from the bucket table.
    """
    b = bucket if bucket is not None else bucket_of(F.col(order), bucket_seconds)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = df.withColumn(BUCKET, b)
    local = (local.withColumn(LOCAL_POS, F.row_number().over(w).cast("bigint"))
             .withColumn(BUCKET_ROWS, F.count(F.lit(1)).over(whole)))
    running = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (local.filter(F.col(LOCAL_POS) == 1).select(*keys, BUCKET, BUCKET_ROWS)
               .withColumn(OFFSET, F.coalesce(F.sum(BUCKET_ROWS).over(running), F.lit(0)).cast("bigint")))
    rows = (local.join(buckets.select(*keys, BUCKET, OFFSET), [*keys, BUCKET], "inner")
            .withColumn(POS, F.col(OFFSET) + F.col(LOCAL_POS)))
    return BucketedSeries(rows=rows, buckets=buckets, keys=keys, order=order)


KIND = "_kind"
REV = "_rev"


def bucketed(df: DataFrame, keys: list[str], order: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
             bucket: Column | None = None) -> DataFrame:
    """Add the time bucket and hash-partition the rows by ``(key, bucket)``.

    Every later window over the same partitioning reuses this one shuffle.
    """
    b = bucket if bucket is not None else bucket_of(F.col(order), bucket_seconds)
    return df.withColumn(BUCKET, b).repartition(*keys, BUCKET)


def with_preceding_rows(base: DataFrame, keys: list[str], order: str, n: int) -> DataFrame:
    """Rows of a bucketed frame plus copies of the ``n`` rows preceding each bucket.

    Copies carry ``_halo = true`` and the bucket they serve. They are found
    without a join: the last ``n`` rows of every bucket ("tails") and one
    marker per bucket are ordered per key by bucket, markers first; each
    marker collects the ``n`` tail rows before it. Between two markers there is
    at least one tail row, so the ``2n`` preceding rows always hold the ``n``
    wanted ones. That window runs over at most ``n + 1`` rows per bucket.
    """
    payload = [c for c in base.columns if c not in (BUCKET,)]
    if n <= 0:
        return base.withColumn(HALO, F.lit(False))
    rev = Window.partitionBy(*keys, BUCKET).orderBy(F.col(order).desc())
    ranked = base.withColumn(REV, F.row_number().over(rev))
    # Own rows and edges read the same columns of ``ranked``, so both branches
    # share one shuffle of the rows. The newest row of a bucket is also its marker.
    own = ranked.drop(REV).withColumn(HALO, F.lit(False))
    kinds = F.when(F.col(REV) == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    edges = (ranked.filter(F.col(REV) <= n)
             .select(*keys, BUCKET, F.explode(kinds).alias(KIND), order, F.struct(*payload).alias("_row")))
    walk = Window.partitionBy(*keys).orderBy(BUCKET, KIND, order).rowsBetween(-2 * n, -1)
    before = F.collect_list(F.when(F.col(KIND) == 1, F.col("_row"))).over(walk)
    last_n = F.slice(F.col("_before"), F.greatest(F.lit(1), F.size("_before") - (n - 1)), n)
    halo = (edges
            .withColumn("_before", before)
            .filter(F.col(KIND) == 0)
            .select(BUCKET, F.explode(last_n).alias("_h"))
            .select(*[F.col(f"_h.{c}").alias(c) for c in payload], BUCKET)
            .withColumn(HALO, F.lit(True))
            .repartition(*keys, BUCKET))
    return own.unionByName(halo.select(*own.columns))


def local_window(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys, BUCKET).orderBy(order)


def rows_frame(keys: list[str], order: str, preceding: int) -> Window:
    return local_window(keys, order).rowsBetween(-preceding, Window.currentRow)


def with_span_halo(df: DataFrame, keys: list[str], ts: str, span_seconds: int,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows bucketed by time, plus copies of each row in the later buckets whose
    start lies within ``span_seconds`` after it, flagged ``_halo``.

    A window over ``(key, bucket)`` with a range frame of at most
    ``span_seconds`` then sees every row it needs.
    """
    secs = F.unix_seconds(F.col(ts))
    own = F.floor(secs / F.lit(bucket_seconds)).cast("bigint")
    last = F.floor((secs + F.lit(span_seconds)) / F.lit(bucket_seconds)).cast("bigint")
    targets = F.sequence(own, F.greatest(own, last))
    return (df.withColumn(BUCKET, F.explode(targets))
            .withColumn(HALO, F.col(BUCKET) != own))


def carry_forward(buckets: DataFrame, keys: list[str], column: str, how: str, alias: str,
                  include_current: bool = False) -> DataFrame:
    """Per bucket, combine a summary column over all earlier buckets of the key.

    ``how`` is ``first`` (value of the earliest bucket), ``max`` or ``sum``.
    """
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, end)
    if how == "first":
        expr = F.first(column).over(w)
    elif how == "max":
        expr = F.max(column).over(w)
    elif how == "sum":
        expr = F.sum(column).over(w)
    else:
        raise ValueError(how)
    return buckets.withColumn(alias, expr)


AFFECTED = "_affected"


def rows_per_bucket(rows: DataFrame, touched: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``id, _bucket, _rows, _affected`` of a series; a bucket is affected if ``touched`` holds for one of its rows."""
    return (rows.groupBy("id", bucket_of(F.col("timestamp"), bucket_seconds).alias(BUCKET))
            .agg(F.count(F.lit(1)).alias("_rows"), F.bool_or(touched).alias(AFFECTED)))


def reached(buckets: DataFrame, n: int) -> DataFrame:
    """Mark as affected also the buckets whose rows have an affected bucket among their ``n`` preceding rows."""
    order = Window.partitionBy("id").orderBy(BUCKET)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    placed = buckets.withColumn("_start", start).withColumn("_end", start + F.col("_rows"))
    last = F.max(F.when(F.col(AFFECTED), F.col("_end"))).over(earlier)
    near = F.coalesce(F.col("_start") - last < n, F.lit(False))
    return placed.withColumn("_near", near).withColumn(AFFECTED, F.col(AFFECTED) | F.col("_near")).drop("_start", "_end", "_near")


def with_context(buckets: DataFrame, n: int) -> DataFrame:
    """Affected buckets, and those that hold any of the ``n`` rows before one."""
    order = Window.partitionBy("id").orderBy(BUCKET)
    start = F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = buckets.withColumn("_start", start).withColumn("_end", start + F.col("_rows"))
    following = F.min(F.when(F.col(AFFECTED), F.col("_start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    return (placed.withColumn("_next", following)
            .filter(F.col(AFFECTED) | (F.col("_next") - F.col("_end") < n)).select("id", BUCKET, AFFECTED))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in HELPER_COLUMNS if c in df.columns])
