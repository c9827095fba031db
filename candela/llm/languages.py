"""Language identification with a bit-sliced Bloom filter over character n-grams.

The filter is a table of bit masks with one bit per language. An n-gram hashes
to a few rows of the table; the AND of those rows is the set of languages that
contain the n-gram, all languages at once. A text is decided by counting, for
each language, how many of its n-grams the language contains.

A Bloom filter also says yes to n-grams it never saw. For language ``l`` with a
share ``f`` of its bits set and ``k`` hashes that happens with probability
``f ** k``, so of ``n`` n-grams with ``c`` hits about
``(c - n * f**k) / (1 - f**k)`` are real; the corrected counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import read_corpus, slices, small_side
from candela.session import materialize

#: Bytes per n-gram; four bytes pack into one unsigned 32-bit integer.
GRAM = 4
UNDETERMINED = "und"
LETTER = r"\p{L}"

#: ASCII letters lower-cased, all other ASCII characters a space, bytes of other characters kept.
FOLD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)],
                np.uint8)
#: Odd multipliers that give each hash of the filter its own order of n-grams.
MULTIPLIERS = (2654435761, 2246822519, 3266489917, 668265263)


@dataclass(frozen=True)
class LanguageFilter:
    """``slices[row]`` holds one bit per language, ``words`` 64-bit words wide."""

    languages: list[str]
    slices: np.ndarray
    false_positive: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], bits: int) -> LanguageFilter:
        languages = sorted(grams)
        slices = np.zeros((1 << bits, max(1, -(-len(languages) // 64))), np.uint64)
        for i, language in enumerate(languages):
            for rows in hashes(grams[language], bits):
                slices[rows, i // 64] |= np.uint64(1 << (i % 64))
        filled = np.array([((slices[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()
                           for i in range(len(languages))])
        return cls(languages, slices, filled ** len(MULTIPLIERS))

    def hits(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Corrected number of n-grams that each language contains, per text."""
        bits = self.slices.shape[0].bit_length() - 1
        found = None
        for rows in hashes(grams, bits):
            found = self.slices[rows] if found is None else found & self.slices[rows]
        counts = np.diff(np.append(starts, len(grams)))
        out = np.zeros((len(starts), len(self.languages)))
        for i in range(len(self.languages)):
            hit = ((found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64)
            summed = np.concatenate([[0], np.cumsum(hit)])
            seen = summed[starts + counts] - summed[starts]
            false = self.false_positive[i]
            out[:, i] = np.maximum(seen - counts * false, 0) / max(1 - false, 1e-9)
        return out

    def judge(self, texts: pa.Array) -> list[pa.Array]:
        """Language, score and known share of every text, as :func:`identify` returns them."""
        names = np.array([*self.languages, UNDETERMINED], object)
        grams, starts = gram_codes(texts)
        hits, counts = self.hits(grams, starts), np.diff(np.append(starts, len(grams)))
        total, best = hits.sum(axis=1), hits.argmax(axis=1)
        known, top = ~np.asarray(texts.is_null()), hits[np.arange(len(best)), best]
        return [pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                pa.array(np.where(known, top / np.where(total > 0, total, 1), 0.0)),
                pa.array(np.where(known, top / np.maximum(counts, 1), 0.0))]


def hashes(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for multiplier in MULTIPLIERS:
        yield (grams * np.uint32(multiplier)) >> np.uint32(32 - bits)


def gram_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of every text of a column, one after another, and where each text's begin.

    One begins at every byte of a text, the last ones padded with spaces, so none
    reaches into the next text. Those that hold no letter are left out.
    """
    parts = [(value.as_buffer() if value.is_valid else b"") for value in column.cast(pa.large_binary())]
    sizes = np.array([len(p) if isinstance(p, bytes) else p.size for p in parts], np.int64)
    gap = b" " * GRAM
    raw = FOLD[np.frombuffer(gap.join([*parts, b""]) or gap, np.uint8)].astype(np.uint32)
    codes = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    ends = np.cumsum(sizes + GRAM) - GRAM
    kept = codes != int.from_bytes(gap, "little")
    between = (ends[:, None] + np.arange(GRAM)).ravel()
    kept[between[between < len(codes)]] = False
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[ends - sizes]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of the batch: each n-gram and how often it occurs."""
    for batch in batches:
        codes, starts = gram_codes(batch.column("text"))
        ends = np.append(starts[1:], len(codes))
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in set(languages):
            own = np.concatenate([codes[a:b] for a, b in zip(starts[languages == language],
                                                             ends[languages == language], strict=True)])
            grams, counts = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])


def train(labelled: DataFrame, texts_per_language: int = 1000, grams_per_language: int = 20_000,
          contrast: float = 0.5, bits: int = 18) -> LanguageFilter | None:
    """Fit the filter on about ``texts_per_language`` labelled texts of each language.

    The sample is drawn by a hash of ``doc_id``, so reruns agree. A language
    keeps its ``grams_per_language`` most frequent n-grams, and of those only
    the ones whose share of its text is at least ``contrast`` times their share
    in any other language, which also drops what a few wrongly labelled texts
    bring in. What reaches the driver is bounded by these two numbers. Rows
    without text or label are ignored; with none left the result is None.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    share = rows.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(small_side(materialize(share, "label-shares")), "lang").where(draw < F.col("share")).select("text", "lang")
    grams = (sample.mapInArrow(count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    language, gram = Window.partitionBy("lang"), Window.partitionBy("gram")
    chosen = (grams.withColumn("part", F.col("n") / F.sum("n").over(language))
              .withColumn("most", F.max("part").over(gram))
              .withColumn("place", F.row_number().over(language.orderBy(F.desc("n"), "gram")))
              .where((F.col("place") <= grams_per_language) & (F.col("part") >= contrast * F.col("most")))
              .select("lang", "gram").toPandas())
    if chosen.empty:
        return None
    return LanguageFilter.build({k: g["gram"].to_numpy(np.uint32) for k, g in chosen.groupby("lang")}, bits)


def identify(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score, known``.

    ``score`` is the winner's share of the corrected counts of all languages,
    ``known`` the share of the text's n-grams that the winner contains.
    Texts that are null or hold no letter are ``und`` with score 0, as is
    everything when no model could be fitted. Equal counts go to the language
    that sorts first; where no n-gram is known they are all 0, and so is the
    score. Each input row gives one output row, repeated ones included.
    """
    lettered = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    rows = docs.select("doc_id", F.when(lettered, F.col("text")).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("known"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *shared.value.judge(batch.column("text"))],
                                             ["doc_id", "lang_pred", "score", "known"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, known double")


def in_known_language(docs: DataFrame, model: LanguageFilter | None, least_known: float) -> DataFrame:
    """The documents of whose n-grams their language contains at least the share ``least_known``, all columns included.

    They are judged where they are read. Texts that are null or hold no letter go, as does everything without a model.
    """
    if model is None:
        return docs.limit(0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pc.greater_equal(shared.value.judge(batch.column("text"))[2], least_known))

    return docs.where(F.col("text").rlike(LETTER)).mapInArrow(keep, docs.schema)


def held_out():
    """One document in five, chosen by the CRC-32 of its id, takes no part in learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = read_corpus(spark, data_dir, "documents")
    return identify(docs, train(docs.where(~held_out()))).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
