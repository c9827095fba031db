"""Packing tokenized documents into sequences of fixed length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.cutting_stock import plan_sequences
from candela.llm.tables import SLICE_BYTES, read_corpus, slices, small_side, texts
from candela.llm.tokenizing import encoder, tokenizer_file
from candela.session import arrow_batches, materialize

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Ids of every document, and its place among the documents of its task.

    ``full`` counts the whole sequences that earlier documents of the task fill,
    ``tail`` is what the document leaves beyond its own, and ``rank`` counts
    earlier documents with the same tail.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, part, full, seen = encoder(content.value).encode_all, TaskContext.get().partitionId(), 0, Counter()
        for batch in slices(batches):
            ids, places = pc.binary_join_element_wise(encode_all(batch.column("text")), end, b""), []
            for sequences, tail in (divmod(n // 4, capacity) for n in pc.binary_length(ids).to_pylist()):
                places.append((part, full, tail, seen[tail]))
                full += sequences
                seen[tail] += 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, *map(pa.array, zip(*places, strict=True))],
                                             ["doc_id", "ids", "part", "full", "tail", "rank"])

    return texts(docs).mapInArrow(encode, "doc_id long, ids binary, part long, full long, tail long, rank long")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Cut documents into pieces and assign them to sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every
    document ends with ``end_id``; a missing text counts as empty and is that id
    alone. Repeated rows are packed each.

    A document fills whole sequences as long as it can. The tails share
    sequences by a cutting-stock plan (:mod:`candela.llm.cutting_stock`), which
    needs only the number of tails of each length and is a small table itself.
    A tail finds its place in the plan by its rank among the tails of its length:
    its rank in its task plus the number in earlier tasks. So ids never move
    between tasks as long as the table of those numbers can be broadcast.
    """
    with arrow_batches(docs.sparkSession, SLICE_BYTES * 3 // 4):
        tokens = materialize(tokenized(docs, tokenizer, end_id, capacity), "tokens", compression="zstd")
    counted = tokens.groupBy("part", "tail").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.length("ids") / F.lit(4 * capacity))).alias("sequences"))
    counted = materialize(counted, "tail-counts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy("part").agg(F.sum("sequences").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("full_before"))
    before = materialize(counted.withColumn("tails_before", F.coalesce(F.sum("n").over(
        Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(F.broadcast(parts), "part").select("part", "tail", "tails_before", "full_before"), "earlier-tasks")

    histogram = np.zeros(capacity, np.int64)
    for tail, n in counted.where("tail > 0").groupBy("tail").agg(F.sum("n")).collect():
        histogram[tail] = n
    plan, shared = plan_sequences(histogram, capacity)
    sent = docs.sparkSession.sparkContext.broadcast((plan, shared))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shared_sequences = sent.value
        first = {int(n): int(i) for i, n in reversed(list(enumerate(rows[:, 0])))}
        last = {int(n): i + 1 for i, n in enumerate(rows[:, 0])}
        for batch in slices(batches, "ids"):
            pieces = []
            ids, tail, rank, full = (batch.column(c).to_pylist() for c in ("ids", "tail", "rank", "full"))
            tails_before, full_before = (batch.column(c).to_pylist() for c in ("tails_before", "full_before"))
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                tokens_of = len(ids[k]) // 4
                for i in range(tokens_of // capacity):
                    pieces.append((doc_id, i * capacity, capacity, ids[k][4 * i * capacity:4 * (i + 1) * capacity],
                                   tokens_of, shared_sequences + full_before[k] + full[k] + i, 0))
                if n := tail[k]:
                    place = tails_before[k] + rank[k]
                    row = first[n] + int(np.searchsorted(rows[first[n]:last[n], 1], place, side="right")) - 1
                    pieces.append((doc_id, tokens_of - n, n, ids[k][-4 * n:], tokens_of,
                                   int(rows[row, 3]) + place - int(rows[row, 1]), int(rows[row, 4])))
            columns = zip(*pieces, strict=True) if pieces else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                [c.split()[0] for c in PIECES.split(", ")])

    return tokens.join(small_side(before), ["part", "tail"]).mapInArrow(assign, PIECES)


def pack_job(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Sequences of 2048 tokens from all documents, each ended by id 1, with a checksum of every piece."""
    return pack_digest(read_corpus(spark, data_dir, "documents"), tokenizer)


def pack_digest(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    return pack(docs, tokenizer_file(tokenizer), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
