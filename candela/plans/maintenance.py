"""Table maintenance and the analytics job that replaces the metric tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.operators import messages as MS
from candela.operators import metrics as M
from candela.operators import quality as Q
from candela.operators.universe import HISTORY_TOPIC
from candela.session import materialize, run_folder
from candela.sinks.tables import (next_version, read_committed, read_partitioned, replace_table, write_partitioned,
                                  write_messages, write_rows)
from candela.sources.tables import CANDLE_HISTORY, SCHEMAS, TOPIC_LOG, read_table


def run_metrics(spark: SparkSession, history: DataFrame, out_dir: str | None, write: bool = True,
                volatility_n: int = 7, beta_n: int = 30, benchmark: str = M.BENCHMARK_ID) -> DataFrame:
    """Replace the price index, volatility and beta tables from one scan.

    The history is deduplicated once and written to the shared checkpoint
    folder; the three metrics read that copy, so the source is
    scanned once and a lost executor does not force a rescan. Each table is
    overwritten in full. With ``write=False`` the same row counts are
    returned and no table changes.
    """
    series = materialize(H.dedupe_history(history), "candle-series", sort_by=("id", "timestamp"))
    outputs = {
        "price_indices": M.price_index(series),
        "volatility_metrics": M.volatility_metrics(series, volatility_n),
        "beta_metrics": M.rolling_beta(series, beta_n, benchmark),
    }
    def produce(item):
        name, df = item
        if write:
            return name, write_rows(df, f"{out_dir.rstrip('/')}/{name}", mode="overwrite")
        return name, df.count()

    # The three tables are independent jobs over the same copy; submitting
    # them together lets the scheduler fill idle executors with the others'
    # tasks while one job waits on a small stage.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        counts = list(pool.map(produce, outputs.items()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def run_metrics_job(spark: SparkSession, data_dir: str, write: bool = True, target: str | None = None) -> DataFrame:
    """Replace the metric tables in ``target``, by default a fresh folder."""
    out = (target or run_folder(spark, "metrics")) if write else None
    return run_metrics(spark, read_table(spark, data_dir, CANDLE_HISTORY), out, write)


def write_partitioned_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Append candles to a table partitioned by ``partition_date`` and clustered
    by ``id, timestamp``; return the table as read back."""
    rows = history.select(*H.HISTORY_COLUMNS)
    if history.isEmpty():  # leaves the folder there, so an empty first load reads back as an empty table
        rows.limit(0).write.mode("append").parquet(path)
    else:
        write_partitioned(rows, path, mode="append")
    return read_partitioned(spark, path, SCHEMAS[CANDLE_HISTORY], H.HISTORY_COLUMNS)


def write_partitioned_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the candle history to the table in ``target``, by default a fresh folder."""
    return write_partitioned_history(spark, read_table(spark, data_dir, CANDLE_HISTORY),
                                     target or run_folder(spark, "historical_data"))


def merge_topic_into_history(spark: SparkSession, history: DataFrame, records: DataFrame, as_of: Column,
                             path: str) -> DataFrame:
    """Upsert accepted topic candles into the history, one row per pair and hour.

    Both sources compete under the deduplication rule, so merging the output
    again with the same topic rows gives the same table. ``path`` is the
    table's root: the merge is written as a new version and committed in one
    step (see :func:`candela.sinks.tables.replace_table`), and the committed
    table is returned.
    """
    topic_rows = MS.accepted(MS.normalize_candles(records.filter(F.col("topic") == HISTORY_TOPIC), as_of),
                             MS.CANDLE_TABLE_COLUMNS)
    merged = H.dedupe_history(history.select(*H.HISTORY_COLUMNS).unionByName(topic_rows))
    replace_table(merged, path, next_version(spark, path))
    return read_committed(spark, path, SCHEMAS[CANDLE_HISTORY], H.HISTORY_COLUMNS)


def merge_topic_into_history_job(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """Merge the topic's candles into the table in ``target``.

    A target without a committed version, such as the fresh folder that is the
    default, starts from the candle history.
    """
    as_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    root = target or run_folder(spark, "historical_data_merged")
    history = read_table(spark, data_dir, CANDLE_HISTORY)
    if next_version(spark, root) > 1:
        history = read_committed(spark, root, SCHEMAS[CANDLE_HISTORY], H.HISTORY_COLUMNS)
    return merge_topic_into_history(spark, history, read_table(spark, data_dir, TOPIC_LOG), as_col, root)


def repair_history(spark: SparkSession, history: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Rewrite the candle table clean; return it and the number of rows per reason.

    One finished, priced candle per pair and hour goes to ``path``, filed under
    its own UTC date. All other rows go to ``<path>_set_aside`` with the reason;
    both together are as many as the input, reason null counting those that stay.
    """
    rows = materialize(Q.repaired_rows(history), "repaired-rows")
    kept = rows.filter(F.col("reason").isNull()).withColumn("partition_date", F.to_date("timestamp")).drop("reason")
    if kept.isEmpty():
        kept.write.mode("overwrite").parquet(path)
    else:
        write_partitioned(kept, path, mode="overwrite")
    write_rows(rows.filter(F.col("reason").isNotNull()), f"{path}_set_aside")
    counts = rows.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    write_rows(counts, f"{path}_counts")
    return read_partitioned(spark, path, SCHEMAS[CANDLE_HISTORY], H.HISTORY_COLUMNS), counts


def repair_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The repaired candle table, written to ``target``, by default a fresh folder."""
    return repair_history(spark, read_table(spark, data_dir, CANDLE_HISTORY), target or run_folder(spark, "repaired"))[0]


def replay_history(spark: SparkSession, history: DataFrame, path: str, kafka_servers: str | None = None) -> tuple[DataFrame, int]:
    """Publish the deduplicated history to the candle topic, or to a folder of the same columns.

    Returns the messages and how many were sent.
    """
    found = materialize(H.replay_messages(H.dedupe_history(history)), "replayed-candles")
    sent = write_messages(found, path, HISTORY_TOPIC, kafka_servers)
    return found.select(F.lit(HISTORY_TOPIC).alias("topic"), "key", "value"), sent


def replay_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages for the whole history, published to ``target``, by default a fresh folder."""
    return replay_history(spark, read_table(spark, data_dir, CANDLE_HISTORY), target or run_folder(spark, "replayed"))[0]
