"""Exact deduplication by content hash, confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import read_corpus, small_side, texts
from candela.session import materialize


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 of the text."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with equal text form a group; the one with the smallest or the
    largest ``doc_id`` (``keep``) stays. A missing text counts as an empty one.
    A repeated row is a copy like any other; if its id is the one that stays,
    both rows are marked as kept. A null ``doc_id`` stays only in a group that
    has no other id.

    Only hashes are grouped over the whole table. The texts behind repeated
    hashes are then grouped by the text itself, which compares their bytes and
    sets apart texts that merely share a hash (``hash_of`` can be exchanged to
    test that). Both groupings combine copies before the shuffle, so a text
    that makes up a third of the corpus costs one row per task.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = texts(docs).select("doc_id", "text", hash_of(F.col("text")).alias("hash"))
    repeated = materialize(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"),
                           "repeated-hashes")
    suspects = rows.join(small_side(repeated), "hash", "left_semi")
    groups = materialize(
        suspects.groupBy("hash", "text").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "equal-texts")
    return (rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
            .join(small_side(groups), ["hash", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))


EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM d WINDOW w AS (PARTITION BY text)
"""


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text; the newest document (largest id) of each stays."""
    return exact_duplicates(read_corpus(spark, data_dir, "documents"), keep="largest")
