"""Near-duplicates by SimHash, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candela.llm import golay
from candela.llm.components import connected_components
from candela.llm.tables import read_corpus, small_side, texts
from candela.session import materialize

SEED = 42


def simhash(text: str, shingle: int) -> int:
    """64-bit fingerprint: each bit is the majority of that bit over the hashes of all word shingles.

    Words are what white space separates, with A-Z lower-cased. Fewer words than
    a shingle make one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1:] - 1
    hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts[:last].tolist(), stops.tolist(), strict=True)],
                      "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, print`` (the fingerprint as a signed long) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])
    return texts(docs).mapInArrow(compute, "doc_id long, print long")


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            prints = np.asarray(batch.column("print"))
            found, owner = golay.keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(prints[owner]), batch.column("node").take(pa.array(owner))],
                ["key", "print", "node"])


def spanning_links(nodes: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is within ``distance`` bits in one bucket, each node reached once.

    Starting from any print, all prints near it are linked to it and taken out,
    then those near each of them, and so on.
    """
    left = np.arange(len(nodes))
    while len(left):
        ahead, left = [left[0]], left[1:]
        while ahead and len(left):
            here = ahead.pop()
            near = np.bitwise_count(prints[left] ^ prints[here]) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                ahead.extend(reached)
                yield np.full(len(reached), nodes[here]), nodes[reached]


def bucket_links(distance: int):
    """Maps rows sorted by bucket to links; a bucket cut by the end of a batch waits for the next."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 4
        for batch in (*batches, None):
            if batch is None:
                end = len(rest[0])
            else:
                new = [np.asarray(batch.column(c)) for c in ("key", "pair", "print", "node")]
                rest = [np.concatenate(x) for x in zip(rest, new, strict=True)]
                last = (rest[0] == rest[0][-1]) & (rest[1] == rest[1][-1])
                end = int(np.argmax(last)) if len(last) else 0
            key, pair, prints, nodes = (x[:end] for x in rest)
            rest = [x[end:] for x in rest]
            if not end:
                continue
            prints = prints.view(np.uint64)
            cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(pair) != 0)) + 1
            starts, stops = np.concatenate([[0], cuts]), np.append(cuts, end)
            size = stops - starts
            two = starts[size == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
            found = [(nodes[two], nodes[two + 1])]
            for i, j in zip(starts[size > 2].tolist(), stops[size > 2].tolist(), strict=True):
                found.extend(spanning_links(nodes[i:j], prints[i:j], distance))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return compute


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, block: int = 10_000) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits (up to 4)
    are linked; ``component_id`` is the smallest ``doc_id`` reachable over
    links, the document's own if it has none. A missing text counts as empty;
    all texts without words have fingerprint 0. Repeated rows get equal results.

    Equal fingerprints are merged first. The distinct ones meet in the buckets
    of their Golay keys (:mod:`candela.llm.golay`) and are compared exactly
    there; a bucket gives only the links that hold it together. Buckets of more
    than ``block`` fingerprints are dealt out in blocks, every two of which
    meet in one task.
    """
    if not 0 <= distance <= golay.REACH:
        raise ValueError(f"fingerprints are only sure to meet up to a distance of {golay.REACH} bits")
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null"),
                           "distinct-fingerprints")
    buckets = distinct.repartition("print").mapInArrow(keyed, "key long, print long, node long")
    full = materialize(buckets.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > block)
                       .select("key", F.ceil(F.col("n") / block).alias("blocks")), "full-buckets")
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (buckets.join(small_side(full), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own).withColumn("other", other)
             .withColumn("pair", F.greatest("own", "other") * F.col("blocks") + F.least("own", "other")))
    links = (dealt.select("key", "pair", "print", "node").repartition("key", "pair")
             .sortWithinPartitions("key", "pair").mapInArrow(bucket_links(distance), "a long, b long"))
    component = materialize(connected_components(links), "components")
    return (prints.join(distinct, "print", "left")
            .join(small_side(component), "node", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.coalesce("component", "node").alias("component_id")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over four-word shingles differs in at most four bits."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), shingle=4, distance=4)
