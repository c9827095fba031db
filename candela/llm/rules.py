"""Quality rules whose cutoffs are proven on labelled documents to spare good texts.

Each rule compares one statistic of a text with a cutoff. A cutoff is used only
if the labelled documents show, by an exact binomial bound, that it rejects few
good texts; each stratum (say, each language) has cutoffs of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import read_corpus, slices, small_side
from candela.session import materialize

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Each rule rejects texts whose ratio of two statistics is above its cutoff. Cutoffs are tried from mild to strict.
RULES = {
    "symbols": (("n_symbols", "n_words"), (1.0, 0.5, 0.25, 0.1, 0.05)),
    "repeated_lines": (("n_dup_lines", "n_lines"), (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "repeated_words": (("n_repeat_words", "n_words"), (0.25, 0.2, 0.15, 0.1, 0.05)),
    "long_words": (("word_chars", "n_words"), (20.0, 15.0, 12.0, 10.0)),
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight that occurs again in the text.

    Windows are compared by hash first; those that share one are then compared word by word.
    """
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(windows, np.uint64)
    for i in range(WINDOW):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + windows]
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    suspects = order[np.append(same, False) | np.insert(same, 0, False)].tolist()
    found = Counter(tuple(words[i:i + WINDOW]) for i in suspects)
    starts = np.array([i for i in suspects if found[tuple(words[i:i + WINDOW])] > 1], np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of a text. White space is ASCII white space; lines without a word don't count."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]
    return (len(words), len(text) - (len(raw) - len(raw.translate(None, SPACE))), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def text_statistics(docs: DataFrame, stratum: str) -> DataFrame:
    """``doc_id, stratum`` and the ``STATISTICS`` of every text; a missing text has none of anything."""
    rows = docs.select("doc_id", F.col(stratum).alias("stratum"), "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([measure(text.as_py() or "") for text in batch.column("text")], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *map(pa.array, found.T)],
                                             ["doc_id", "stratum", *STATISTICS])

    kinds = {name: kind for name, kind in rows.dtypes}
    return rows.mapInArrow(read, f"doc_id {kinds['doc_id']}, stratum {kinds['stratum']}, "
                           + ", ".join(f"{name} long" for name in STATISTICS))


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials that succeed with probability ``p``; 1 from the mean on."""
    if k >= n * p:
        return 1.0
    i = np.arange(k)
    steps = np.log((n - i) / (i + 1.0)) + np.log(p) - np.log1p(-p)
    return float(np.exp(n * np.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def breaks(rule: str, cutoff: Column) -> Column:
    (part, whole), _ = RULES[rule]
    return F.col(part) > cutoff * F.col(whole)


def proven_cutoffs(good: DataFrame, max_rejected: float, error: float) -> DataFrame:
    """One row per stratum with a cutoff for each rule, null where none is proven, from statistics of good texts.

    With probability ``1 - error`` no stratum loses more than the share
    ``max_rejected`` of its good texts. Both are divided among the rules, and
    ``error`` among the strata as well (Bonferroni). A rule's cutoffs are tested
    from mild to strict up to the first that fails, an order fixed beforehand,
    which costs no further correction.
    """
    counts = materialize(good.groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.count_if(breaks(rule, F.lit(cutoff))).alias(f"{rule}_{i}")
        for rule, (_, cutoffs) in RULES.items() for i, cutoff in enumerate(cutoffs)]), "rejected-good-texts")
    strata = max(1, counts.count())

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            chosen = {"stratum": frame["stratum"]}
            for rule, (_, cutoffs) in RULES.items():
                chosen[rule] = []
                for _, row in frame.iterrows():
                    proven = None
                    for i, cutoff in enumerate(cutoffs):
                        if at_most(row[f"{rule}_{i}"], row["n"], max_rejected / len(RULES)) > error / len(RULES) / strata:
                            break
                        proven = cutoff
                    chosen[rule].append(proven)
            yield pd.DataFrame(chosen).astype({rule: "float64" for rule in RULES})

    return counts.mapInPandas(choose, f"stratum {dict(good.dtypes)['stratum']}, " + ", ".join(f"{rule} double" for rule in RULES))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02, error: float = 0.05,
                min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Statistics and verdict for every document: ``doc_id``, ``STATISTICS``, ``base_failed, kept``.

    Texts with fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` of them in repeated windows, always fail. The
    others are rejected if they break a rule at the cutoff proven for their
    stratum (:func:`proven_cutoffs`), and stay where none is proven, as in
    strata with few labels.

    ``labels`` has ``doc_id`` and the boolean ``good``. An id that repeats there
    is good if all its rows are; rows without an id or a label teach nothing.
    A null stratum is one like any other. Repeated documents are judged row by row.
    """
    found = materialize(text_statistics(docs, stratum).withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))), "text-statistics")
    labelled = labels.where("good is not null").groupBy("doc_id").agg(F.bool_and("good").alias("good")).where("good")
    good = found.where("not base_failed").join(labelled.select("doc_id"), "doc_id", "left_semi")
    cutoffs = materialize(proven_cutoffs(good, max_rejected, error), "cutoffs").withColumnRenamed("stratum", "of")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(breaks(rule, F.col(rule)), F.lit(False))
    return (found.join(small_side(cutoffs), F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *STATISTICS, "base_failed", (~(F.col("base_failed") | rejected)).alias("kept")))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, with cutoffs proven per language on the labelled ones."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return apply_rules(read_corpus(spark, data_dir, "documents"), labels)
