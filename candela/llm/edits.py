"""Token counts that follow edits without encoding the documents again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candela.llm.tables import read_corpus, slices, texts
from candela.llm.tokenizing import Encoder, encoder, tokenizer_file

TREES = "doc_id long, text string, sizes array<int>, counts array<int>"
COUNTS = "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, chars_encoded long"
CLEANED = re.compile(r"\b(?:(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|(?P<number>\d+(?:[.,]\d+)*)"
                     r"|(?P<word>\w++)(?: (?P=word)\b)+)")

#: Start and end of the characters to replace, and what takes their place.
Edit = tuple[int, int, str]


def leaves(text: str, encode: Encoder, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of each leaf: ``words`` neighbouring pre-tokens that can be encoded on their own."""
    parts, ids = encode.parts(text)
    sizes = np.array([len(p) + 1 for p in parts])
    sizes[0] -= 1
    at = np.arange(0, len(parts), words)
    return np.add.reduceat(sizes, at), np.add.reduceat([len(x) // 4 for x in ids], at)


class TokenTree:
    """Sums of token counts over ranges of leaves, in a binary tree whose root holds the document's count."""

    def __init__(self, counts: np.ndarray):
        self.width = 1 << max(0, int(len(counts) - 1).bit_length())
        self.sums = np.zeros(2 * self.width, np.int64)
        self.sums[self.width:self.width + len(counts)] = counts
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2).sum(axis=1)
            level //= 2

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def put(self, leaf: int, count: int) -> None:
        node = leaf + self.width
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def recount(text: str, sizes: np.ndarray, counts: np.ndarray, edits: list[Edit],
            encode: Encoder) -> tuple[int, int]:
    """Tokens of the edited text, and how many characters had to be encoded for that.

    Edits replace ``text[start:stop]`` and don't overlap. Each touches the leaves
    it lies in; one leaf more on either side stays as it is in the text and
    keeps the cuts around the region valid. Regions that meet are encoded as one.
    """
    tree, ends, encoded = TokenTree(counts), np.cumsum(sizes), 0
    regions: list[list] = []
    for start, stop, new in sorted(edits):
        low = max(0, int(np.searchsorted(ends, start, side="right")) - 1)
        high = min(len(sizes) - 1, int(np.searchsorted(ends, max(stop - 1, start), side="right")) + 1)
        if regions and low <= regions[-1][1] + 1:
            regions[-1][1] = max(regions[-1][1], high)
            regions[-1][2].append((start, stop, new))
        else:
            regions.append([low, high, [(start, stop, new)]])
    for low, high, changes in regions:
        at, parts = int(ends[low] - sizes[low]), []
        for start, stop, new in changes:
            parts += [text[at:start], new]
            at = stop
        region = "".join([*parts, text[at:int(ends[high])]])
        encoded += len(region)
        for leaf in range(low + 1, high + 1):
            tree.put(leaf, 0)
        tree.put(low, len(encode.encode(region)) // 4)
    return tree.total, encoded


def with_trees(batches: Iterator[pa.RecordBatch], content: str, words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [leaves(text.as_py(), encoder(content), words) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text"), *(pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1))],
            ["doc_id", "text", "sizes", "counts"])


def with_counts(batches: Iterator[pa.RecordBatch], edit: Callable[[str], list[Edit]], content: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = []
        for text, sizes, counts in zip(*(batch.column(name) for name in ("text", "sizes", "counts")), strict=True):
            before = counts.values.to_numpy()
            changes = edit(text.as_py())
            after = recount(text.as_py(), sizes.values.to_numpy(), before, changes, encoder(content)) if changes else (before.sum(), 0)
            found.append((before.sum(), len(changes), *after))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in range(4))],
                                         ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "chars_encoded"])


def token_trees(docs: DataFrame, tokenizer: str, words: int = 16) -> DataFrame:
    """Every document with the leaves of its tree, to be kept together: ``doc_id, text, sizes, counts``."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return texts(docs).mapInArrow(lambda batches: with_trees(batches, content.value, words), TREES)


def cleaning_edits(text: str) -> list[Edit]:
    """Masks for e-mail addresses and numbers, and cuts that leave one of a word written several times in a row."""
    return [(m.end("word"), m.end(), "") if m["word"] else (m.start(), m.end(), f"<{m.lastgroup}>") for m in CLEANED.finditer(text)]


def edited_counts(trees: DataFrame, edit: Callable[[str], list[Edit]], tokenizer: str) -> DataFrame:
    """Token counts before and after the edits that ``edit`` finds in a text, one row per row of ``trees``.

    ``trees`` comes from :func:`token_trees`. Returns ``doc_id, n_tokens, n_edits,
    n_tokens_edited, chars_encoded``, the last being the length of what had to be encoded
    again. Each row is counted on its own, so ids may repeat or be missing.
    """
    content = trees.sparkSession.sparkContext.broadcast(tokenizer)
    return trees.mapInArrow(lambda batches: with_counts(batches, edit, content.value), COUNTS)


def new_edited_counts(docs: DataFrame, edit: Callable[[str], list[Edit]], tokenizer: str, words: int = 16) -> DataFrame:
    """What :func:`edited_counts` returns, for documents without trees yet: both steps share a pass and its known words."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return texts(docs).mapInArrow(lambda batches: with_counts(with_trees(batches, content.value, words), edit, content.value), COUNTS)


def masked_token_counts_job(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Tokens of every document, and what is left of them once it is cleaned by :func:`cleaning_edits`."""
    return new_edited_counts(read_corpus(spark, data_dir, "documents"), cleaning_edits, tokenizer_file(tokenizer))
