"""Reading the corpus tables, and two building blocks the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.session import materialize
from candela.sources.tables import table_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a task works on at a time; arrays of many times this size fit beside it.
SLICE_BYTES = 4 << 20

#: A table of at most this many short rows (under about 100 bytes each) is broadcast.
BROADCAST_ROWS = 200_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a missing text as the empty one.

    Operators start from this projection, so further columns of the input,
    whatever their names, never meet the operator's own.
    """
    return docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices with at most ``size`` bytes in one text column, or a single row beyond that."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it is short, else as it is.

    The table is one that was just written, so counting it reads only file
    footers. Beyond the bound Spark shuffles both sides of the join and splits
    the partitions of frequent keys. It isn't meant for rows that hold arrays,
    nor for tables with a row for most documents: those are joined as they are.
    """
    return F.broadcast(table) if table.count() <= rows else table


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``row_id``, a number that tells rows apart whose ``doc_id`` repeats or is missing.

    It is the ``doc_id`` of all other rows. Rows that agree in id and text share one.
    """
    repeated = materialize(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
                           .select(F.col("doc_id").alias("of"), F.lit(True).alias("again")), "repeated-ids")
    if repeated.isEmpty():
        return docs.select("doc_id", "text", F.col("doc_id").cast("long").alias("row_id"))
    drawn = F.lit(-(1 << 62)) - F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"), F.lit(1 << 61))
    return (docs.join(small_side(repeated), F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text", F.when(F.col("again"), drawn).otherwise(F.col("doc_id").cast("long")).alias("row_id")))


def with_offsets(df: DataFrame, order_by: list[str], size: str | Column, name: str, label: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows before this one in the given order.

    Rows are range-partitioned and summed within each partition; the totals of
    the partitions before it, one row each, complete the sum. No task sees more
    than its own partition.
    """
    ordered = materialize(
        df.withColumn("_size", size if isinstance(size, Column) else F.col(size))
        .repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), label)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.sum("_size").alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .join(F.broadcast(parts), "_part")
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_part", "_row", "_size", "_within", "_start"))
