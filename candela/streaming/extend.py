"""Loading the candle topic into a table that already exists, with columns it may not have yet.

The table is a folder of loads. Its rows so far are one load, and every
micro-batch adds one of its own, which replaces itself if it runs again after a
failure. Added columns stand in the files that have them; older files are left as
they are and read as null there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.expressions import computed_once, json_field, strict_json
from candela.operators import history as H
from candela.operators import messages as MS
from candela.operators.universe import HISTORY_TOPIC
from candela.sinks.tables import read_if_written, write_partitioned
from candela.streaming.ingest import await_all

LOAD = "load"


def read_loads(spark: SparkSession, table: str, fields: list[str] = ()) -> DataFrame:
    """The table with its five columns, all columns ever added and, null so far, the given ``fields``."""
    stored = spark.read.option("mergeSchema", "true").parquet(table)
    added = [c for c in stored.columns if c not in (*H.HISTORY_COLUMNS, LOAD)]
    return stored.select(*H.HISTORY_COLUMNS, *added, *[F.lit(None).cast("string").alias(f) for f in fields if f not in added])


def start_table(history: DataFrame, table: str) -> None:
    """Make ``history`` the first load of a table that has none, however often it is tried."""
    write_partitioned(history.select(*H.HISTORY_COLUMNS), f"{table}/{LOAD}=start", mode="overwrite")


def message_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """Add the named top-level fields of each message: their text, or null if they hold anything else."""
    if not names:
        return records
    parsed = computed_once(records, _v=strict_json(F.col("value").cast("string"), "map<string,variant>"))
    kept = [F.when(F.schema_of_variant(json_field(F.col("_v"), n)) == "STRING",
                   F.try_variant_get(json_field(F.col("_v"), n), "$", "string")).alias(n) for n in names]
    return parsed.select(*records.columns, F.struct(*kept).alias("_added"))


def load_writer(table: str, rejects: str, as_of: Column, fields: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        found = MS.normalize_candles(message_fields(batch, fields), as_of).persist()
        try:
            added = [F.col(f"_added.{name}").alias(name) for name in fields]
            write_partitioned(found.filter(F.col("reason").isNull()).select(*H.HISTORY_COLUMNS, *added),
                              f"{table}/{LOAD}={batch_id}", mode="overwrite")
            MS.rejected(found).write.mode("overwrite").parquet(f"{rejects}/{LOAD}={batch_id}")
        finally:
            found.unpersist()
    return write


def extend_history(spark: SparkSession, history: DataFrame, records: DataFrame, out_dir: str, as_of: Column,
                   new_fields: tuple[str, ...] = ("source",)) -> DataFrame:
    """Append the topic's candles to the table in ``out_dir`` and return it.

    A table without rows starts from ``history``. Messages bring the table's
    columns and the fields in ``new_fields``, matched by exact name; other
    fields are dropped. Progress is committed after each micro-batch's rows and
    rejects are written, so a failed write is tried again and nothing is loaded twice.
    """
    table, rejects = f"{out_dir}/historical_data", f"{out_dir}/historical_data_rejects"
    fields = [f for f in dict.fromkeys(new_fields) if f not in H.HISTORY_COLUMNS]
    checkpoint = f"{out_dir}/_checkpoints/extend_history"
    if read_if_written(spark, f"{out_dir}/_started") is None:
        start_table(history, table)
        spark.range(1).write.mode("overwrite").parquet(f"{out_dir}/_started")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    await_all([records.filter(F.col("topic") == HISTORY_TOPIC).writeStream
               .foreachBatch(load_writer(table, rejects, as_of, fields))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName("extend_history").start()])
    return read_loads(spark, table, fields)
