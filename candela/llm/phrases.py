"""Phrases whose words occur together more often than apart.

A frequent phrase has only frequent words. So the words are counted first, and
the frequent ones are numbered. Phrases are then counted as lists of these
numbers, which take a few bytes each. What is shuffled grows in proportion to
the text, however many phrases are frequent, and all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as count_up

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candela.llm.tables import SLICE_BYTES, read_corpus, slices
from candela.session import arrow_batches, materialize

PIECE_ENDS = r"[.,;:!?\n\x0B\x0C\r]"
SPACES = r"[ \t]+"
#: Words and parts of phrases with at least this share of all occurrences are few enough to be sent to every task.
COMMON = 1 / (1 << 14)
#: Text whose words a task counts at least, where there is enough: equal words of one task are shuffled as one row.
TASK_BYTES = 64 << 20
#: Text for each group of phrases that is added up at once.
GROUP_BYTES = 32 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, words int, phrase string, n long"


class Words:
    """The words of a slice of documents in order: ``ids`` in its ``vocabulary``, with the piece and language of each."""

    def __init__(self, batch: pa.RecordBatch):
        pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), PIECE_ENDS)
        words = pc.split_pattern_regex(pieces.flatten(), SPACES)
        flat = words.flatten()
        kept = pc.not_equal(flat, "")
        encoded = flat.filter(kept).dictionary_encode()
        self.vocabulary, self.ids = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        self.piece = pc.list_parent_indices(words).filter(kept).to_numpy()
        languages = batch.column("lang").dictionary_encode()
        self.languages = languages.dictionary
        self.language = languages.indices.to_numpy()[pc.list_parent_indices(pieces).to_numpy()[self.piece]].astype(np.int64)


class Numbering:
    """Numbers of the frequent words, commonest first, and of the languages."""

    def __init__(self, words: pa.Array, languages: pa.Array):
        self.words, self.languages = words, languages
        for self.seed in count_up():  # nearly always the first one tells all words apart
            hashes = self.hashed(words)
            self.order = np.argsort(hashes)
            self.hashes = hashes[self.order]
            if (self.hashes[1:] != self.hashes[:-1]).all():
                break

    def hashed(self, words: pa.Array) -> np.ndarray:
        return np.fromiter((xxh64_intdigest(word, self.seed) for word in words.to_pylist()), np.uint64, len(words))

    def of(self, words: pa.Array) -> np.ndarray:
        """The number of each word, -1 for those that aren't frequent."""
        hashes = self.hashed(words)
        at = np.searchsorted(self.hashes, hashes)
        found = np.flatnonzero(at < len(self.hashes))
        found = found[self.hashes[at[found]] == hashes[found]]
        numbers = self.order[at[found]]
        same = pc.equal(self.words.take(pa.array(numbers)), words.take(pa.array(found))).to_numpy(zero_copy_only=False)
        result = np.full(len(words), -1)
        result[found[same]] = numbers[same]
        return result

    def codes(self, phrases: np.ndarray) -> np.ndarray:
        """A number for each column of ``phrases``, a language and its words, that only equal columns share."""
        code, most = phrases[0].astype(np.int64), len(self.languages)
        for words in phrases[1:]:
            if most * len(self.words) >= 1 << 63:
                _, code = np.unique(code, return_inverse=True)  # small numbers again, so the product can't overflow
                most = len(code)
            code = code * len(self.words) + words
            most *= len(self.words)
        return code


def word_counts(rows: DataFrame, min_count: int) -> DataFrame:
    """``lang, words, phrase, n`` of the words that occur ``min_count`` times in a language; ``words`` 0 counts all its words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            code, n = np.unique(words.language * len(words.vocabulary) + words.ids, return_counts=True)
            language, word = np.divmod(code, max(1, len(words.vocabulary)))
            every, total = np.unique(words.language, return_counts=True)
            for lang, size, phrase, times in ((language, 1, words.vocabulary.take(pa.array(word)), n),
                                              (every, 0, pa.array([""] * len(every), pa.string()), total)):
                yield pa.RecordBatch.from_arrays([words.languages.take(pa.array(lang)), pa.array([size] * len(lang), pa.int32()),
                                                  phrase, pa.array(times)], ["lang", "words", "phrase", "n"])

    return (rows.mapInArrow(count, COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def phrase_counts(rows: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang, words, phrase, n`` of all phrases that occur ``min_count`` times; ``words`` 0 counts a language's words.

    Tasks count the phrases of a few megabytes of text at a time. They deal
    them to groups by their words, so that a group meets every count of its phrases, and
    none grows with the corpus or with a common phrase.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    single = materialize(word_counts(rows.coalesce(max(1, size // TASK_BYTES)), min_count), "word-counts")
    frequent = single.where("words = 1").groupBy("phrase").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "phrase")
    numbering = rows.sparkSession.sparkContext.broadcast(Numbering(*(
        column.toArrow().column(0).combine_chunks() for column in (frequent.select("phrase"), single.where("words = 0").select("lang")))))
    groups = max(1, size // GROUP_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbering.value
        for batch in slices(batches):
            words = Words(batch)
            number = known.of(words.vocabulary)[words.ids]
            language = pc.fill_null(pc.index_in(words.languages, value_set=known.languages), -1).to_numpy()[words.language]
            start = np.flatnonzero(number >= 0)
            for length in range(2, max_words + 1):
                start = start[start + length <= len(number)]
                last = start + length - 1
                start = start[(words.piece[last] == words.piece[start]) & (number[last] >= 0)]
                phrases = np.stack([language[start], *(number[start + i] for i in range(length))]).astype(np.int32)
                _, first, n = np.unique(known.codes(phrases), return_index=True, return_counts=True)
                phrases = np.vstack([phrases[:, first], n.astype(np.int32)])
                mixed = np.zeros(len(n), np.uint64)
                for column in phrases[:-1]:
                    mixed = (mixed + column.astype(np.uint64)) * MIX
                group = (mixed >> np.uint64(32)) % np.uint64(groups)
                order = np.argsort(group.astype(np.min_scalar_type(groups)), kind="stable")
                found, ends = np.unique(group, return_counts=True)
                parts = np.split(phrases[:, order], np.cumsum(ends)[:-1], axis=1) if len(found) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length] * len(found), pa.int32()), pa.array(found.astype(np.int32)),
                     pa.array([part.shape[1] for part in parts], pa.int32()),
                     pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts], pa.binary())],
                    ["words", "group", "size", "phrases"])

    def add_up(table: pa.Table) -> pa.Table:
        known, length = numbering.value, table["words"][0].as_py()
        phrases = np.concatenate([
            np.frombuffer(pa.decompress(part, size * (length + 2) * 4, "zstd"), np.int32).reshape(length + 2, size)
            for part, size in zip(table["phrases"].to_pylist(), table["size"].to_pylist(), strict=True)], axis=1)
        code = known.codes(phrases[:-1])
        order = np.argsort(code)
        first = np.flatnonzero(np.diff(code[order], prepend=-1))
        n = np.add.reduceat(phrases[-1][order], first, dtype=np.int64)
        language, *words = phrases[:-1, order[first[n >= min_count]]]
        return pa.table({"lang": known.languages.take(pa.array(language)), "words": pa.array([length] * len(language), pa.int32()),
                         "phrase": pc.binary_join_element_wise(*(known.words.take(pa.array(word)) for word in words), " "),
                         "n": n[n >= min_count]})

    return single.unionByName(rows.mapInArrow(count, "words int, group int, size int, phrases binary")
                              .groupBy("words", "group").applyInArrow(add_up, COUNTS))


def with_part_counts(cut: DataFrame, parts: DataFrame, least: float, side: str, name: str) -> DataFrame:
    """Add ``name``, how often the part in column ``side`` occurs.

    Very common words are part of a large share of all phrases. Parts that
    occur at least ``least`` times are few and sent to every task, so those phrases stay where they are.
    """
    of = parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    common = F.broadcast(of.where(F.col(name) >= least))
    others = cut.join(common.drop(name), ["lang", side], "left_anti").join(of.where(F.col(name) < least), ["lang", side])
    return cut.join(common, ["lang", side]).unionByName(others)


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into pieces at punctuation and line ends, pieces into words
    at spaces and tabs, with A-Z lower-cased. A phrase of 2 to ``max_words``
    words that occurs ``a >= min_count`` times within pieces is cut in two at its
    weakest point; with ``l`` and ``r`` occurrences of the two parts its
    ``score`` is ``floor(1000000 * a * a / (l * r))``. Phrases that lie in a
    longer one with ``covered_percent`` of their occurrences or more are left
    out. ``n`` counts all words of the language.

    A missing text is an empty one and a missing language ``und``; repeated rows
    count each time. All numbers are exact.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    with arrow_batches(docs.sparkSession, SLICE_BYTES * 3 // 4):
        counts = materialize(phrase_counts(rows, max_words, min_count), "phrase-counts")
    phrases = counts.where("words > 1")
    parts = counts.where((F.col("words") > 0) & (F.col("words") < max_words))
    totals = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    least = COMMON * (totals.agg(F.sum("all_words")).first()[0] or 0)
    cut = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .withColumn("left", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k")))
           .withColumn("right", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k") - F.col("words"))))
    for side, name in (("left", "l"), ("right", "r")):
        cut = with_part_counts(cut, parts, least, side, name)
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("n", "l", "r")}
    score = F.call_function("div", (exact["n"] * exact["n"] * F.lit(1_000_000)).cast("decimal(38,0)"),
                            (exact["l"] * exact["r"]).cast("decimal(38,0)")).cast("long")
    scored = cut.groupBy("lang", "phrase", F.col("n").alias("a")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    covers = inner.groupBy("lang", F.array_join(F.slice(F.split("phrase", " "), F.col("at"), F.col("size")), " ").alias("phrase")).agg(
        F.max("n").alias("longer"))
    strongest = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
            .withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r",
                    F.col("all_words").alias("n"), "weakest.score"))


COLLOCATIONS_SQL = r"""
WITH p AS (SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(translate(coalesce(text, ''),
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\x0B\x0C\r]')) AS piece FROM documents),
w AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM p),
g AS (SELECT lang, k, unnest(list_transform(range(1, len(w) - k + 2), lambda i: array_to_string(w[i:i + k - 1], ' '))) AS phrase
      FROM w, (VALUES (1), (2), (3)) s(k)),
f AS (SELECT lang, k, phrase, count(*) AS n FROM g GROUP BY ALL),
total AS (SELECT lang, sum(n)::BIGINT AS n FROM f WHERE k = 1 GROUP BY lang),
c AS (SELECT lang, k, phrase, n AS a, unnest(range(1, k)) AS cut, string_split(phrase, ' ') AS w FROM f WHERE k > 1 AND n >= 10),
s AS (SELECT c.lang, c.k, c.phrase, a, cut, l.n AS l, r.n AS r, (1000000::HUGEINT * a * a // (l.n::HUGEINT * r.n))::BIGINT AS score
      FROM c JOIN f l ON l.lang = c.lang AND l.phrase = array_to_string(w[1:cut], ' ')
             JOIN f r ON r.lang = c.lang AND r.phrase = array_to_string(w[cut + 1:c.k], ' ')),
weakest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
covered AS (SELECT lang, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase, a AS longer FROM c WHERE k = 3),
longest AS (SELECT lang, phrase, max(longer) AS longer FROM covered GROUP BY ALL),
kept AS (SELECT s.* FROM weakest s LEFT JOIN longest USING (lang, phrase) WHERE longer IS NULL OR 100 * longer < 50 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, total.n, score
FROM kept JOIN total USING (lang)
QUALIFY rank <= 2000
"""


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language in the documents."""
    return collocations(read_corpus(spark, data_dir, "documents"))
