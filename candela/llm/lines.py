"""Removing lines that many documents share, with two Bloom filters in front of the shuffle.

One filter holds every line seen in some document, the other every line seen in
at least two. Only lines of the second can repeat, so only they are shuffled and
counted exactly; a false positive costs one row and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candela.llm.tables import read_corpus, texts
from candela.session import materialize

SPACE = b" \t\n\v\f\r"
#: The filters are merged in this many slices.
SLICES = 64
BITS_PER_LINE = 16


def line_keys(text: str, min_chars: int) -> dict[bytes, list[int]]:
    """Numbers of the lines of each key: the line without outer white space, A-Z lower-cased."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.encode().split(b"\n")):
        key = line.strip(SPACE).lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            found.setdefault(key, []).append(number)
    return found


def places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The two bits of each line's 64-bit hash in a filter of ``bits`` bits, a power of two."""
    return [(hashes & np.uint64(bits - 1)).astype(np.int64), (hashes >> np.uint64(32) & np.uint64(bits - 1)).astype(np.int64)]


def repeat_filter(docs: DataFrame, min_chars: int, max_bits: int) -> tuple[np.ndarray, int]:
    """The filter of lines seen in two or more documents, packed, and its number of bits.

    Each task fills both filters for its documents. A line is in the merged
    second filter if a task saw it twice or if two tasks saw it once:
    ``twice = twice_a | twice_b | (once_a & once_b)``. The filters grow with the
    number of lines up to ``max_bits``; beyond that more lines pass and are
    counted exactly.
    """
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 1
    bits = min(max_bits, max(1 << 13, 1 << int(lines * BITS_PER_LINE - 1).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            hashes = np.array([xxh64_intdigest(key) for text in batch.column("text")
                               for key in line_keys(text.as_py(), min_chars)], np.uint64)
            hashes, counts = np.unique(hashes, return_counts=True)
            here = places(hashes, bits)
            again = (counts > 1) | (once[here[0]] & once[here[1]])
            for place in here:
                once[place] = True
                twice[place[again]] = True
        packed = [np.packbits(x).reshape(SLICES, -1) for x in (once, twice)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), *(pa.array([s.tobytes() for s in x]) for x in packed)],
            ["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, *both in zip(*(batch.column(c).to_pylist() for c in ("slice", "once", "twice")), strict=True):
                once, twice = (np.frombuffer(x, np.uint8) for x in both)
                if number in merged:
                    a, b = merged[number]
                    twice = b | twice | (a & once)
                    once = a | once
                merged[number] = [once, twice]
        yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int32()),
                                          pa.array([t.tobytes() for _, t in merged.values()], pa.binary())], ["slice", "twice"])

    rows = (docs.select("text").mapInArrow(fill, "slice int, once binary, twice binary").repartition("slice")
            .mapInArrow(merge, "slice int, twice binary").collect())
    slices = {r["slice"]: r["twice"] for r in rows}
    return np.frombuffer(b"".join(slices.get(i, bytes(bits // 8 // SLICES)) for i in range(SLICES)), np.uint8), bits


def without_lines(text: str, doc_id: int, shared: dict[bytes, int | None], min_chars: int) -> tuple[int, int, str]:
    """Lines of the text, how many of them go, and the rest; a shared line's first occurrence stays in the document named for it."""
    drop: set[int] = set()
    for key, numbers in line_keys(text, min_chars).items() if shared else ():
        if key in shared:
            drop.update(numbers[1:] if shared[key] == doc_id else numbers)
    if not drop:
        return text.count("\n") + 1, 0, text
    parts = text.split("\n")
    return len(parts), len(drop), "\n".join([part for i, part in enumerate(parts) if i not in drop])


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = False,
                      max_bits: int = 1 << 28, sent_bytes: int = 32 << 20) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share: ``doc_id, n_lines, n_dropped, text``.

    Lines are compared without outer white space and with A-Z lower-cased; keys
    shorter than ``min_chars`` characters always stay. All lines of a shared key
    go, or with ``keep_first`` all but the first one in the document with the
    smallest ``doc_id``. A missing text counts as one empty line. ``doc_id``
    identifies a document: rows that repeat it count as further documents, and
    rows without it don't count and are returned whole.

    Shared lines of up to ``sent_bytes`` in all are sent to every task, so texts
    are rewritten where they are read. Longer lists are dealt to the documents
    that hold the lines, which costs a shuffle of the texts.
    """
    rows = texts(docs)
    packed, bits = repeat_filter(rows, min_chars, max_bits)
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(packed)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [(doc_id, key) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    if doc_id is not None for key in line_keys(text.as_py(), min_chars)]
            here = places(np.array([xxh64_intdigest(key) for _, key in keys], np.uint64), bits)
            seen = np.logical_and.reduce([sent.value[p >> 3] >> (7 - (p & 7)) & 1 for p in here]).astype(bool)
            doc_ids, found = zip(*(keys[i] for i in np.flatnonzero(seen)), strict=True) if seen.any() else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    repeats = materialize(rows.mapInArrow(suspects, "doc_id long, key binary"), "suspected-repeats")
    first = F.min("doc_id") if keep_first else F.lit(None).cast("long")
    shared = materialize(repeats.groupBy("key").agg(F.count("*").alias("n"), first.alias("first"))
                         .where(F.col("n") >= min_docs).select("key", "first"), "shared-lines")
    size = shared.agg(F.sum(F.length("key") + 100)).first()[0] or 0
    if size <= sent_bytes:
        everywhere = context.broadcast({bytes(r["key"]): r["first"] for r in shared.collect()})
        listed = rows.withColumn("shared", F.lit(None).cast("array<struct<key:binary,first:long>>"))
    else:
        everywhere = context.broadcast({})
        listed = rows.join(materialize(repeats.join(shared, "key").groupBy("doc_id").agg(
            F.collect_list(F.struct("key", "first")).alias("shared")), "lines-to-drop"), "doc_id", "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, own in zip(*(batch.column(c) for c in ("doc_id", "text", "shared")), strict=True):
                drop = {r["key"]: r["first"] for r in own.as_py()} if own.is_valid else everywhere.value
                found.append(without_lines(text.as_py(), doc_id.as_py(), drop if doc_id.is_valid else {}, min_chars))
            counts, gone, kept = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return listed.select("doc_id", "text", "shared").mapInArrow(rewrite, "doc_id long, n_lines long, n_dropped long, text string")


SHARED_LINES_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS n FROM documents),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
f AS (SELECT key FROM k WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM f)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (key NOT IN (FROM f)), '')) AS kept_sha256
FROM k GROUP BY doc_id
"""


def shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share."""
    return drop_shared_lines(read_corpus(spark, data_dir, "documents"), min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
