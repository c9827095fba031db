"""Removing passages that occur more than once anywhere in the corpus.

A passage is a stretch of ``length`` bytes. Comparing all of them would mean a
row per byte, so texts are first cut into runs: neighbouring passages whose
least-hashed short gram is the same. Equal passages have the same such gram, its
anchor, so only runs that share an anchor can hold repeats, and most anchors
occur once. Runs that are equal as a whole are repeats throughout. For the few
that differ somewhere, at the edges of what was copied, the passages are sorted
as suffixes (:mod:`candela.llm.suffixes`) and compared with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from candela.llm.suffixes import BASE, Buffer, repeated
from candela.llm.tables import read_corpus, small_side, texts, with_row_ids
from candela.session import materialize

#: Texts are hashed in buffers of about this many bytes, a longer text in one of its own.
CHUNK = 1 << 21
#: Low bits of a gram's hash that are replaced by its position, so the leftmost of equals is the least.
PLACE = np.uint64((1 << 28) - 1)
RUNS = "doc_id long, anchor long, run long, start int, passages int, weight int"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima within blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def find_runs(parts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of all texts: text number, anchor, hash of the run, first passage, number of passages, weight.

    ``weight`` is 2 if the anchor occurs in the run more than once, as in text
    that repeats itself, and else 1.
    """
    raw = b"".join(parts)
    buffer, sizes = Buffer(raw), np.array([len(p) for p in parts])
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    ends = np.cumsum(sizes)
    grams = buffer.grams(gram)
    least = sliding_least((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    owner = np.repeat(np.arange(len(parts)), sizes)[:len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + length <= ends[owner])
    least, owner = least[valid], owner[valid]
    if not len(valid):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    turn = np.concatenate([[True], (owner[1:] != owner[:-1]) | ((least[1:] ^ least[:-1]) & ~PLACE != 0)])
    at = np.flatnonzero(turn)
    count = np.diff(np.append(at, len(valid)))
    moved = np.concatenate([[0], np.cumsum(np.concatenate([[False], least[1:] != least[:-1]]) & ~turn)])
    weight = 1 + (moved[at + count] > moved[at])
    start = valid[at]
    hashes = [xxh3_64_intdigest(raw[i:j]) for i, j in zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)]
    return (owner[at], grams[(least[at] & PLACE).astype(np.int64)].view(np.int64), np.array(hashes, np.uint64).view(np.int64),
            start - (ends - sizes)[owner[at]], count, weight)


def anchored_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text.as_py().encode() for text in batch.column("text")]
            ids, at = np.asarray(batch.column("doc_id")), 0
            while at < len(parts):
                stop, held = at + 1, len(parts[at])
                while stop < len(parts) and held + len(parts[stop]) <= CHUNK:
                    held += len(parts[stop])
                    stop += 1
                owner, anchor, run, start, count, weight = find_runs(parts[at:stop], length, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at:stop][owner]), pa.array(anchor), pa.array(run),
                     *(pa.array(x.astype(np.int32)) for x in (start, count, weight))],
                    [c.split()[0] for c in RUNS.split(", ")])
                at = stop
    return docs.mapInArrow(compute, RUNS)


def spans(starts: np.ndarray, flags: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches covered by flagged neighbours: their group, where they begin and where they end."""
    at = np.flatnonzero(flags)
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(group[at]) != 0)]) if len(at) else np.zeros(0, bool)
    first = at[new]
    last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else first
    return group[first], starts[first], starts[last] + length


def compare_runs(length: int, gram: int):
    """Maps runs with their bytes, sorted by anchor, to the spans of each that occur elsewhere too."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in (*batches, None):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
                anchors = held.column("anchor").to_numpy()
                whole = int(np.argmax(anchors == anchors[-1])) if len(anchors) else 0
            else:
                whole = held.num_rows if held is not None else 0
            if not whole:
                continue
            table, held = held.slice(0, whole), held.slice(whole)
            pieces = table.column("bytes").to_pylist()
            buffer = Buffer(b"".join(pieces))
            sizes = np.array([len(p) for p in pieces])
            count, begin = sizes - length + 1, np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(whole), count)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            starts, anchor = begin[row] + inside, table.column("anchor").to_numpy()
            owner = np.repeat(np.arange(whole), sizes)
            grams = buffer.grams(gram)
            marks = np.flatnonzero(grams.view(np.int64) == anchor[owner[:len(grams)]])
            # Equal passages have their first anchor at the same place and the same ends, so the groups to sort are small.
            offset = marks[np.searchsorted(marks, starts)] - starts
            numbers = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
            group = (numbers[row] * length + offset).astype(np.uint64) * np.uint64(BASE) ^ buffer.ends(starts, length)
            found = repeated(buffer, starts, group, length)
            which, low, high = spans(inside, found, row, length)
            first = table.column("start").to_numpy()[which]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column("doc_id").to_numpy()[which]), pa.array((first + low).astype(np.int32)),
                 pa.array((first + high).astype(np.int32))], ["doc_id", "low", "high"])
    return compute


def cut_runs(length: int):
    """Maps a document and the places of some of its runs to the runs with their bytes."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, r["anchor"], r["start"], text[r["start"]:r["start"] + r["passages"] + length - 1])
                    for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(), (t.as_py().encode() for t in batch.column("text")),
                                                  batch.column("runs").to_pylist(), strict=True) for r in runs]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "anchor", "start", "bytes"])
    return compute


def single_passages(length: int):
    """Maps runs with their bytes to one row per passage: its 128-bit hash, document and place."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, piece in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "bytes")), strict=True):
                n = len(piece) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxh3_128_digest(piece[i:i + length]) for i in range(n)]), pa.array(np.full(n, doc_id)),
                     pa.array(np.arange(start, start + n, dtype=np.int32))], ["passage", "doc_id", "low"])
    return compute


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, runs, kept = [], [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            raw = text.as_py().encode()
            parts, at, removed, count = [], 0, 0, 0
            for low, high in sorted((s["low"], s["high"]) for s in found or ()):
                if low > at or not count:
                    parts.append(raw[at:low])
                    at, count = low, count + 1
                removed += max(0, high - at)
                at = max(at, high)
            sizes.append(len(raw))
            gone.append(removed)
            runs.append(count)
            kept.append(b"".join([*parts, raw[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, gone, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = 200, gram: int = 40, block: int = 5_000) -> DataFrame:
    """Documents without what occurs more than once: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Every byte covered by a stretch of ``length`` bytes that also starts anywhere
    else, in the same document or another, is removed; ``kept`` holds the other
    bytes, which may split a character. All copies go, none is kept as the
    first. A missing text counts as empty. Every row is a document of its own,
    also where its ``doc_id`` repeats or is missing.

    An anchor with more than ``block`` different runs, such as the edge of a
    passage quoted in a large part of the corpus, isn't sorted in one task:
    its passages are counted by their 128-bit hash instead.
    """
    rows = with_row_ids(texts(docs))
    named = rows.select(F.col("row_id").alias("doc_id"), "text")
    runs = materialize(anchored_runs(named, length, gram), "runs", compression="zstd")
    shared = materialize(runs.groupBy("anchor").agg(F.sum("weight").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    candidates = materialize(runs.join(small_side(shared), "anchor"), "candidate-runs", compression="zstd")

    variants = materialize(candidates.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.max("weight").alias("weight"),
        F.min(F.struct("doc_id", "start", "passages")).alias("one")), "run-variants")
    copied = variants.where("copies > 1").select("anchor", "run")
    whole = candidates.join(small_side(materialize(copied, "copied-runs")), ["anchor", "run"], "left_semi").select(
        "doc_id", F.col("start").alias("low"), (F.col("start") + F.col("passages") + F.lit(length - 1)).alias("high"))

    mixed = materialize(variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.max(
        F.when(F.col("copies") == 1, F.col("weight"))).alias("weight")).where("weight is not null and (variants > 1 or weight > 1)")
        .select("anchor", (F.col("variants") > block).alias("wide")), "mixed-anchors")
    chosen = (variants.join(small_side(mixed), "anchor").select("one.*", "anchor", "wide").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "start", "passages")).alias("runs")))
    pieces = materialize(named.join(chosen, "doc_id").mapInArrow(
        cut_runs(length), "doc_id long, anchor long, start int, bytes binary"), "run-bytes", compression="zstd")
    wide = small_side(materialize(mixed.where("wide").select("anchor"), "wide-anchors"))
    edges = (pieces.join(wide, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare_runs(length, gram), "doc_id long, low int, high int"))
    single = pieces.join(wide, "anchor", "left_semi").mapInArrow(single_passages(length), "passage binary, doc_id long, low int")
    frequent = materialize(single.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage"), "passages")
    counted = single.join(small_side(frequent), "passage", "left_semi").select(
        "doc_id", "low", (F.col("low") + F.lit(length)).alias("high"))

    found = materialize(whole.union(edges).union(counted).groupBy("doc_id").agg(
        F.collect_list(F.struct("low", "high")).alias("spans")), "repeated-spans")
    spotted = found.select(F.col("doc_id").alias("row_id"), "spans")
    return rows.join(spotted, "row_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 200-byte stretches that occur more than once in the corpus."""
    return drop_repeated_passages(read_corpus(spark, data_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
