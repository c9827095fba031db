"""Token-id files: Parquet that can be read by document, by range or by column.

A folder holds one row per document in ascending ``doc_id`` order, dealt over
files whose names sort in the same order: ``file`` (its number), ``doc_id``,
``start`` (ids before the document in its file), ``n_tokens`` and ``ids``, a
list of integers. Ids are dictionary-encoded, which packs them into as many
bits as the row group's vocabulary needs; the sorted columns are
delta-encoded. Row groups and pages are kept small, and every file carries page
indexes, so reading a few documents or only the metadata touches few pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import read_corpus, slices, texts
from candela.llm.tokenizing import encoder, tokenizer_file
from candela.session import run_folder

SCHEMA = "file int, doc_id long, start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      row_group_bytes: int = 32 << 20, page_rows: int = 2_000) -> None:
    """Encode every text and write the folder ``path``, which must not exist.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` is appended to
    every document. A missing text counts as empty. Repeated rows are written
    each, next to one another; rows without ``doc_id`` come first.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, file, start = encoder(content.value).encode_all, TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = pc.binary_join_element_wise(encode_all(batch.column("text")), end, b"")
            sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                             pa.array(np.frombuffer(ids.buffers()[2], "<i4", int(sizes.sum()))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), file, np.int32)), batch.column("doc_id"),
                 pa.array(start + ends - sizes), pa.array(sizes.astype(np.int32)), lists],
                ["file", "doc_id", "start", "n_tokens", "ids"])
            start += int(sizes.sum())

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, SCHEMA).write
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``, with ``start`` counted from the first document of the folder.

    Where each file starts follows from the metadata columns alone, one row per file.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at, ids = np.asarray(lists.offsets), np.ascontiguousarray(np.asarray(lists.values), "<i4")
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")),
                                              pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
    return rows.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Write all documents as token-id files, each ended by id 0, and describe what the files hold."""
    path = run_folder(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir, "documents"), path, tokenizer_file(tokenizer), end_id=0)
    return with_checksums(read_token_files(spark, path))
