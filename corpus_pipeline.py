"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept, all their columns
included, and returns those it keeps; the last returns the packed pieces.
:func:`run` writes every stage's result as Parquet under
``spark.checkpoint.dir`` and reads it back, so a lost executor costs at most
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.exact import exact_duplicates
from candela.llm.languages import in_known_language, train
from candela.llm.mixing import repeated_documents
from candela.llm.packing import pack_digest
from candela.llm.simhash import near_duplicates
from candela.llm.tables import read_corpus, small_side
from candela.session import materialize

#: Least share of a text's n-grams that its language must know. Held-out documents in learned languages had 0.57 or
#: more, sentences in others 0.31 or less.
LEAST_KNOWN = 0.4


def without(docs: DataFrame, found: DataFrame, gone: Column, label: str) -> DataFrame:
    """The documents but those for which ``gone`` holds in ``found``, an operator's row per document.

    Where several rows share a ``doc_id``, they go only if all of them are to
    go; rows without an id always stay.
    """
    ids = found.groupBy("doc_id").agg(F.bool_and(gone).alias("gone")).where("gone").select("doc_id")
    return docs.join(small_side(materialize(ids, label)), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: missing texts, texts without letters or with too few learned n-grams."""
    return in_known_language(docs, train(docs), LEAST_KNOWN)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document of each group with identical text, and one of rows that repeat both id and text."""
    copies = materialize(exact_duplicates(docs, keep="largest").where("not kept")
                         .select(F.col("doc_id").alias("copy_id"), "text_sha256").distinct(), "exact-copies")
    text_hash = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    kept = docs.join(small_side(copies), docs["doc_id"].eqNullSafe(copies["copy_id"]) & (text_hash == copies["text_sha256"]),
                     "left_anti")
    repeated = small_side(materialize(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"),
                                      "repeated-ids"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the oldest document of each group of near-duplicates."""
    found = near_duplicates(docs, shingle=4, distance=4)
    return without(docs, found, F.col("doc_id") != F.col("component_id"), "near-copies")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    A document comes as many times as the mix takes it; the one that a source's
    last fraction ends in is rounded to a whole copy or none. Rows of a source
    that share a ``doc_id``, or have none, all come equally often. Documents
    without words are left out.
    """
    return repeated_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack them into sequences of 2048 tokens."""
    return pack_digest(docs)


STAGES = [("language identification", known_language), ("exact deduplication", distinct_texts),
          ("near-deduplication", distinct_documents), ("source mixing", mixed_sources), ("packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
