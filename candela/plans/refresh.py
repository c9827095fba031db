"""Nightly refresh: merge new candles into the history and bring the metric tables up to date.

Only rows that a changed candle can reach are computed again. In its own pair
that is the candle, the returns of it and the next one, and the rows whose
frames hold them; through the benchmark's returns it is all pairs at those hours
and the frames after them. Reach is tracked per pair and time bucket, so the
windows run over the affected buckets and the few before them that they look
back to, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.operators import messages as MS
from candela.operators import metrics as M
from candela.operators import series as S
from candela.operators.universe import HISTORY_TOPIC
from candela.session import materialize, run_folder
from candela.sinks.tables import committed_path, next_version, replace_tables
from candela.sources.tables import CANDLE_HISTORY, TOPIC_LOG, read_table

HISTORY, INDEX, VOLATILITY, BETA = "historical_data", "price_indices", "volatility_metrics", "beta_metrics"
KEYS = ["id", S.BUCKET]


def merged_changes(series: DataFrame, arrived: DataFrame) -> DataFrame:
    """The merged series, each row with its ``change`` (new, changed or same) and whether any stored value is ``touched``.

    Both sources compete under the deduplication rule in one grouped maximum,
    which also keeps the row that the series had.
    """
    row = F.struct("ingestion_timestamp", "close", "partition_date")
    both = series.select(*H.HISTORY_COLUMNS, F.lit(True).alias("_old")).unionByName(
        arrived.select(*H.HISTORY_COLUMNS, F.lit(False).alias("_old")))
    best = both.groupBy("id", "timestamp").agg(F.max(row).alias("_best"), F.max(F.when(F.col("_old"), row)).alias("_had"))
    same = F.col("_had.close").eqNullSafe(F.col("_best.close"))
    change = F.when(F.col("_had").isNull(), "new").when(~same, "changed").otherwise("same")
    touched = F.col("_had").isNull() | ~same | ~F.col("_had.partition_date").eqNullSafe(F.col("_best.partition_date"))
    return best.select("id", "timestamp", "_best.close", "_best.ingestion_timestamp", "_best.partition_date",
                       change.alias("change"), touched.alias("touched"))


def _in_buckets(rows: DataFrame, buckets: DataFrame, bucket_seconds: int, how: str = "left_semi") -> DataFrame:
    """Rows of a series that lie in the given buckets, or with ``left_anti`` in no other."""
    return (rows.withColumn(S.BUCKET, S.bucket_of(F.col("timestamp"), bucket_seconds))
            .join(buckets.select(*KEYS), KEYS, how).drop(S.BUCKET))


def refreshed_index(merged: DataFrame, old: DataFrame) -> DataFrame:
    """Index of the touched candles, and of whole pairs whose first candle is one of them; all others as before."""
    first = merged.groupBy("id").agg(F.min_by(F.struct("close", "touched"), "timestamp").alias("_first"))
    rows = (merged.join(first, "id").filter(F.col("touched") | F.col("_first.touched"))
            .select("id", "timestamp", "close",
                    (F.try_divide("close", F.col("_first.close")) * F.lit(100.0)).alias("price_index"), "partition_date"))
    rows = materialize(rows, "refreshed-index")
    return old.join(rows, ["id", "timestamp"], "left_anti").unionByName(rows)


def refreshed_volatility(merged: DataFrame, old: DataFrame, n: int, bucket_seconds: int) -> DataFrame:
    """Volatility of the buckets whose frames hold a touched candle; all others as before."""
    buckets = materialize(S.with_context(S.reached(S.rows_per_bucket(merged, F.col("touched"), bucket_seconds), n), n), "reach")
    affected = buckets.filter(S.AFFECTED)
    rows = M.volatility_metrics(_in_buckets(merged, buckets, bucket_seconds), n, bucket_seconds)
    return _in_buckets(old, affected, bucket_seconds, "left_anti").unionByName(_in_buckets(rows, affected, bucket_seconds))


def refreshed_beta(merged: DataFrame, old: DataFrame, n: int, benchmark: str, bucket_seconds: int) -> DataFrame:
    """Beta of the buckets that changed returns reach, the pair's own or the benchmark's; all others as before.

    Matched returns outside the affected buckets come from the old table.
    """
    own = S.reached(S.rows_per_bucket(merged, F.col("touched"), bucket_seconds), 1)
    is_benchmark = F.col("id") == F.lit(benchmark)
    times = own.groupBy(S.BUCKET).agg(F.bool_or(F.col(S.AFFECTED) & is_benchmark).alias("_all"), F.bool_or(S.AFFECTED).alias("_any"))
    # Where the benchmark's returns change, every pair is matched again; its own are needed wherever any pair's are.
    spread = own.join(times, S.BUCKET).withColumn(S.AFFECTED, F.col(S.AFFECTED) | F.col("_all") | (is_benchmark & F.col("_any")))
    buckets = materialize(S.with_context(spread.drop("_all", "_any"), 1), "reach")
    affected = buckets.filter(S.AFFECTED)
    found = S.drop_helpers(M.benchmark_matched(_in_buckets(merged.drop("change", "touched"), buckets, bucket_seconds),
                                               benchmark, bucket_seconds=bucket_seconds))
    columns = ["id", "timestamp", "close", "daily_return", "btc_return", "partition_date"]
    matched = materialize(_in_buckets(old.select(*columns), affected, bucket_seconds, "left_anti")
                          .unionByName(_in_buckets(found.select(*columns), affected, bucket_seconds)), "matched-returns")

    # A bucket may have lost all its rows; it still reaches those after it.
    counted = (S.rows_per_bucket(matched, F.lit(False), bucket_seconds).drop(S.AFFECTED).join(affected, KEYS, "full")
               .withColumn("_rows", F.coalesce("_rows", F.lit(0))).withColumn(S.AFFECTED, F.coalesce(S.AFFECTED, F.lit(False))))
    frames = materialize(S.with_context(S.reached(counted, n), n), "reach")
    again = frames.filter(S.AFFECTED)
    rows = M.matched_beta(_in_buckets(matched, frames, bucket_seconds), n, bucket_seconds)
    return _in_buckets(old, again, bucket_seconds, "left_anti").unionByName(_in_buckets(rows, again, bucket_seconds))


def refresh_metrics(spark: SparkSession, history: DataFrame, arrived: DataFrame, root: str, volatility_n: int = 7,
                    beta_n: int = 30, benchmark: str = M.BENCHMARK_ID, bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Merge ``arrived`` candles into the history under ``root`` and refresh its three metric tables.

    The first run computes the tables of ``history`` in full. All four tables
    are replaced in one commit: a run that breaks off leaves the old ones, and
    its repetition ends where an undisturbed run would. Merging the same candles
    again changes nothing. Returns one row per candle with the refreshed values
    and its ``change``.
    """
    if next_version(spark, root) == 1:
        series = materialize(H.dedupe_history(history), "candle-series", sort_by=("id", "timestamp"))
        replace_tables(spark, {"series": series, INDEX: M.price_index(series, bucket_seconds),
                               VOLATILITY: M.volatility_metrics(series, volatility_n, bucket_seconds),
                               BETA: M.rolling_beta(series, beta_n, benchmark, bucket_seconds)}, root, 1)
    version, current = next_version(spark, root), committed_path(spark, root)
    before = spark.read.parquet(f"{current}/{HISTORY if version > 2 else 'series'}")
    merged = materialize(merged_changes(before, arrived), "merged-series", sort_by=("id", "timestamp"))
    old = {name: spark.read.parquet(f"{current}/{name}") for name in (INDEX, VOLATILITY, BETA)}
    replace_tables(spark, {
        HISTORY: merged.select(*H.HISTORY_COLUMNS), INDEX: refreshed_index(merged, old[INDEX]),
        VOLATILITY: refreshed_volatility(merged, old[VOLATILITY], volatility_n, bucket_seconds),
        BETA: refreshed_beta(merged, old[BETA], beta_n, benchmark, bucket_seconds)}, root, version)
    new = {name: spark.read.parquet(f"{committed_path(spark, root)}/{name}") for name in (INDEX, VOLATILITY, BETA)}
    hour = ["id", "timestamp"]
    return (merged.select(*hour, "close", "change")
            .join(new[INDEX].select(*hour, "price_index"), hour, "left")
            .join(new[VOLATILITY].select(*hour, f"volatility_{volatility_n}d"), hour, "left")
            .join(new[BETA].select(*hour, f"beta_{beta_n}d"), hour, "left")
            .select(*hour, "close", "price_index", f"volatility_{volatility_n}d", f"beta_{beta_n}d", "change"))


def refresh_metrics_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """Merge the topic's candles and refresh the tables in ``target``, by default a fresh folder."""
    as_col: Column = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    records = read_table(spark, data_dir, TOPIC_LOG).filter(F.col("topic") == HISTORY_TOPIC)
    arrived = MS.accepted(MS.normalize_candles(records, as_col), MS.CANDLE_TABLE_COLUMNS)
    return refresh_metrics(spark, read_table(spark, data_dir, CANDLE_HISTORY), arrived, target or run_folder(spark, "refreshed"))
