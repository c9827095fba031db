"""Mixing sources to target weights, without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import WORD, read_corpus, small_side, with_offsets
from candela.session import materialize


def water_level(sources: DataFrame, max_epochs: float) -> float:
    """The level at which ``min(weight * level, max_epochs * size)`` sums to the whole corpus.

    Starts with every source at its share. Sources above their cap are clamped
    there and what they can't take is shared by weight among the others, which
    may push more of them over; every pass clamps at least one more, and the
    loop ends when none is above. Each pass is one small aggregate.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = -1.0
    while True:
        open_ = F.col("weight") * F.lit(level) < cap if level >= 0 else F.lit(True)
        row = sources.agg(F.sum("source_size").alias("total"),
                          F.sum(F.when(~open_, cap)).alias("clamped"),
                          F.sum(F.when(open_, F.col("weight"))).alias("weight")).first()
        if not row.total or not row.weight:
            return max(level, 0.0)
        higher = (row.total - (row.clamped or 0.0)) / row.weight
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def placed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 7,
           block_docs: int = 10_000) -> DataFrame:
    """What :func:`mix` returns, with the place of each document in its source's order and the ``whole`` repetitions of the source.

    ``size`` counts the words of the text (0 if missing). Sources in code point
    order, the null source last, get ``weights`` in turn; their targets share
    the size of the whole corpus by weight, capped at ``max_epochs`` times each
    source's own size (:func:`water_level`).

    A target of 2.4 times the source takes each of its documents twice, and
    four tenths of the source once more: documents in an order drawn from
    ``seed`` until the words suffice, the last one in part. So a source meets
    its target to the word, and reruns agree. Sources without words take none.
    Rows that repeat a ``doc_id`` are drawn one by one.

    The order runs through blocks of about ``block_docs`` documents, so a source
    that holds most of the corpus is summed by many tasks.
    """
    sized = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("long").alias("size"))
                        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.isnull("source"))
    ranked = with_offsets(totals, ["last", "source"], F.lit(1), "place", "source-places")
    sources = ranked.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"))
    level = water_level(sources, max_epochs)
    targets = materialize(sources.select(F.col("source").alias("of"), "source_size", F.least(
        F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(max_epochs))).alias("target")), "targets")

    blocks = max(1, sized.count() // block_docs)
    drawn = sized.withColumn("block", F.pmod("draw", F.lit(blocks)))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(drawn.groupBy("source", "block").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("block").alias("in"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")), "block-starts")
    before = (Window.partitionBy("source", "block").orderBy("draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = drawn.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    return (placed
            .join(small_side(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).drop("of")
            .join(small_side(targets), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", "draw", F.lit(blocks).alias("blocks"), whole.alias("whole"),
                    (whole * F.col("size") + F.greatest(F.lit(0), F.least(
                        F.col("size"), rest - F.col("start") - F.col("before")))).cast("long").alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 7,
        block_docs: int = 10_000) -> DataFrame:
    """How many words of each document a weighted mix takes: ``doc_id, source, size, source_size, target, taken``.

    Parameters and rules are those of :func:`placed`.
    """
    return placed(docs, weights, max_epochs, seed, block_docs).drop("draw", "blocks", "whole")


def place(draw: Column, blocks: Column, doc_id: Column) -> Column:
    """Where a document stands in its source's order."""
    return F.struct(F.pmod(draw, blocks).alias("block"), draw.alias("draw"), doc_id.alias("doc_id"))


def repeated_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """The documents themselves, each as many times as the mix takes it.

    The document that a source's last fraction ends in is rounded to a whole
    copy or none, and documents without words are left out. The order and one
    row per source, with its whole repetitions and the last document of its
    fraction, decide about every document where it is read.
    """
    found = placed(docs, weights, max_epochs, seed)
    extra = F.round(F.col("taken") / F.col("size")) > F.col("whole")
    ends = materialize(found.where("size > 0").groupBy("source", "whole", "blocks").agg(F.max(F.when(extra, place(
        F.col("draw"), F.col("blocks"), F.col("doc_id")))).alias("last")).withColumnRenamed("source", "of"), "source-ends")
    here = place(F.xxhash64(F.lit(seed), docs["doc_id"]), F.col("blocks"), docs["doc_id"])
    times = F.col("whole") + F.when(here <= F.col("last"), 1).otherwise(0)
    copies = F.explode(F.array_repeat(F.lit(1), F.when(docs["text"].rlike(WORD), times).otherwise(0).cast("int")))
    return docs.join(small_side(ends), docs["source"].eqNullSafe(ends["of"])).select(*[docs[c] for c in docs.columns], copies.alias("copy")).drop("copy")


MIX_TARGETS_SQL = r"""
WITH RECURSIVE sizes AS (
  SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+'))) AS size
  FROM documents GROUP BY source),
s AS (SELECT source, size, 1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight FROM sizes),
levels AS (
  SELECT 0 AS step, (SELECT sum(size) / sum(weight) FROM s)::DOUBLE AS level
  UNION ALL
  SELECT step + 1, (SELECT (sum(size) - coalesce(sum(3 * size) FILTER (weight * level >= 3 * size), 0))
                           / sum(weight) FILTER (weight * level < 3 * size) FROM s)
  FROM levels WHERE step < 60)
SELECT source, size AS source_size,
       least(weight * (SELECT max(level) FROM levels), 3.0 * size) AS target
FROM s
"""


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighted 1, 2, 3 in turn, three epochs at most."""
    return mix(read_corpus(spark, data_dir, "documents")).drop("source")
