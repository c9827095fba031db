"""Grouping words with their misspellings: words one edit apart, the frequent one naming the rare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import slices
from candela.session import materialize

#: What separates words: everything but letters of the Latin-1 range, once A-Z are lower-cased.
BETWEEN_WORDS = "[^a-zÀ-ÿ]+"
#: An edit is looked for in parts of two code points, or in this many parts of a longer word.
MOST_PARTS = 32
#: Words and compared code points that a task holds at a time.
TILE_WORDS, TILE_POINTS = 20_000, 1 << 25


def word_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """``word, n``: how often each word of at least ``min_chars`` code points occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text").drop_null()), BETWEEN_WORDS).flatten()
            found = words.filter(pc.greater_equal(pc.utf8_length(words), min_chars)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def part_width(length: Column) -> Column:
    return F.greatest(F.lit(2), F.ceil(length / MOST_PARTS)).cast("int")


def shared_rests(words: DataFrame) -> DataFrame:
    """Words dealt to the groups in which their single edits are found: ``length, part, rest, words``.

    Cut the longer of two words one edit apart into parts: the edit lies in one
    of them, and the words agree before and after it. So each word joins, as a
    word of its own length and as one that lacks a code point, a group for every
    part, named by the rest around that part. Groups of words up to 64 code
    points differ in two adjacent letters at most, which bounds their size by the
    square of the alphabet, however many words share a beginning or an end.
    """
    length, part = F.col("length"), F.col("part")
    width = part_width(length)
    after = F.greatest(length - (part + 1) * width, F.lit(0))
    rest = F.xxhash64(F.substring("word", F.lit(1), part * width), F.when(after > 0, F.right("word", after)).otherwise(""))
    own = F.char_length("word")
    return (words.select("word", "n", F.explode(F.array(own, own + 1)).alias("length"))
            .select("*", F.explode(F.sequence(F.lit(0), F.ceil(length / width).cast("int") - 1)).alias("part"))
            .groupBy("length", "part", rest.alias("rest")).agg(F.collect_list(F.struct("word", "n")).alias("words"))
            .where(F.size("words") > 1))


def code_points(words: list[str], backwards: bool) -> np.ndarray:
    """One row of code points per word, padded with zeros; from the end if ``backwards``."""
    return np.array([w[::-1] for w in words] if backwards else words).view(np.uint32).reshape(len(words), -1)


def equal_run(matrix: np.ndarray, a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Number of leading code points that rows ``a`` and ``b`` share."""
    differs = matrix[a] != matrix[b]
    return np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1), matrix.shape[1]), shorter)


def single_edits(words: list[str], group: np.ndarray, length: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose words are one edit apart.

    The words' matrix is compared with itself, moved on by one row after the
    other: two words are one edit apart if what they share at the beginning and
    at the end reaches the longer length less one. A pair meets in several
    groups; it counts in that of its own length and of the part where the words first differ.
    """
    begins, ends = code_points(words, False), code_points(words, True)
    sizes = np.array([len(w) for w in words])
    width = np.maximum(2, -(-length // MOST_PARTS))
    chunk = max(1, TILE_POINTS // begins.shape[1])
    left, shift, found = np.arange(len(words)), 0, []
    while len(left):
        shift += 1
        left = left[left + shift < len(words)]
        left = left[group[left] == group[left + shift]]
        for at in range(0, len(left), chunk):
            a = left[at:at + chunk]
            b = a + shift
            shorter, longer = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            same = equal_run(begins, a, b, shorter)
            near = ((same + equal_run(ends, a, b, shorter) >= longer - 1) & (longer == length[a]) & (same // width[a] == part[a]))
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (left, left)


def near_words(words: DataFrame) -> DataFrame:
    """Every two words one inserted, deleted or replaced code point apart, in both directions: ``word, near, near_n``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch.column("words")).to_numpy()
            ends, lengths, start = np.cumsum(counts), batch.column("length").to_numpy(), 0
            while start < batch.num_rows:
                before, size = ends[start - 1] if start else 0, min(TILE_WORDS, TILE_POINTS // lengths[start])
                stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
                tile = batch.slice(start, stop - start)
                listed = tile.column("words").flatten()
                texts, n = listed.field("word"), listed.field("n")
                group = np.repeat(np.arange(tile.num_rows), counts[start:stop])
                a, b = single_edits(texts.to_pylist(), group, *(tile.column(c).to_numpy()[group] for c in ("length", "part")))
                here, there = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
                yield pa.RecordBatch.from_arrays([texts.take(here), texts.take(there), n.take(there)], ["word", "near", "near_n"])
                start = stop

    # Longest first, so that words padded to one length are of similar length.
    return (shared_rests(words).select("length", "part", "words").sortWithinPartitions(F.desc("length"))
            .mapInArrow(compare, "word string, near string, near_n long"))


def follow(links: DataFrame) -> DataFrame:
    """``word, root`` for links ``word, form``: where a chain of forms ends. Each pass doubles the distance covered."""
    roots = materialize(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left"), "word-roots")
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words of all texts with the more frequent word each is a variant of: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters with A-Z lower-cased, at least ``min_chars``
    code points long and at least ``min_count`` times in the corpus (``n``).
    ``n_near`` counts the words one edit away. The most frequent of them (of
    equals, the first in code-point order) is the word's ``form`` if it occurs at
    least ``ratio`` times as often; ``root`` is where the chain of forms ends, the
    word itself if it has none. Missing and empty texts hold no words; repeated
    rows count each time.
    """
    words = materialize(word_counts(docs, min_chars).where(F.col("n") >= min_count), "word-counts")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    named = materialize(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "word-forms")
    return (named.join(follow(named.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
