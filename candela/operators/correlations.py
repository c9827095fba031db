"""Pairwise correlation matrix of returns.

Every two pairs are correlated over the hours both traded. The hours are cut
into time chunks and the ids into hashed blocks; each chunk of two blocks is one
Arrow-batched task, which emits per co-occurring pair of ids the count, means
and centred sums of their shared hours. No per-hour pair rows are ever produced.
The chunks of a pair are then merged around its overall means. Since everything
is centred on shared hours alone, one extreme return elsewhere in a pair's
history costs no precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators import series as S
from candela.operators.metrics import HOURLY_RETURNS_SQL

MOMENTS = "n bigint, ma double, mb double, saa double, sbb double, sab double"


def _shared_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Count, means and centred sums of every two ids, for one time chunk and one pair of id blocks.

    Values are taken relative to the first shared one, so a constant side has a
    centred sum of exactly zero. NaN is a value: the sums of a side that holds
    it are NaN. No two ids that share an hour give an empty frame without columns.
    """
    (row, hours), (column, ids) = pd.factorize(pdf["timestamp"]), pd.factorize(pdf["id"], sort=True)
    x, present = np.zeros((len(hours), len(ids))), np.zeros((len(hours), len(ids)), dtype=bool)
    x[row, column], present[row, column] = pdf["r"], True
    ids = np.asarray(ids, dtype=object)
    block = pdf.drop_duplicates("id").set_index("id")["_block"].loc[ids].to_numpy()
    across = pdf["_bi"].iat[0] != pdf["_bj"].iat[0]
    found = []
    for i in range(len(ids) - 1):
        other = np.arange(i + 1, len(ids))
        if across:  # only pairs that straddle the two blocks belong to this group
            other = other[block[other] != block[i]]
        other = other[(present[:, [i]] & present[:, other]).any(axis=0)]
        if not len(other):
            continue
        shared = present[:, [i]] & present[:, other]
        n, first = shared.sum(axis=0), shared.argmax(axis=0)
        a = np.where(shared, x[:, [i]] - x[first, i], 0.0)
        b = np.where(shared, x[:, other] - x[first, other], 0.0)
        mean_a, mean_b = a.sum(axis=0) / n, b.sum(axis=0) / n
        a, b = np.where(shared, a - mean_a, 0.0), np.where(shared, b - mean_b, 0.0)
        found.append(pd.DataFrame({
            "id_a": ids[i], "id_b": ids[other], "n": n, "ma": x[first, i] + mean_a, "mb": x[first, other] + mean_b,
            "saa": (a * a).sum(axis=0), "sbb": (b * b).sum(axis=0), "sab": (a * b).sum(axis=0)}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame()


def _total(of) -> Column:
    """Sum of an expression over a pair's chunks."""
    return F.aggregate("_chunks", F.lit(0.0), lambda total, c: total + of(c))


def return_correlations(returns: DataFrame, chunk_seconds: int = 7 * S.DAY_SECONDS,
                        ids_per_block: int = 256, n_ids: int | None = None) -> DataFrame:
    """Pearson correlation of hourly returns for every two ids sharing hours.

    ``id_a < id_b``; ``observations`` counts shared hours with both returns.
    The correlation is null with fewer than two observations or when either
    side is constant over them, and NaN if a shared return is.

    Ids are hashed into blocks of about ``ids_per_block``; each row is sent to
    the groups of its block paired with every block, so a group holds one time
    chunk of at most two blocks of ids and stays small however many pairs are
    traded. ``n_ids`` (the number of distinct ids, counted from the returns when
    not given) sets the number of blocks.
    """
    r = (returns.filter(F.col("simple_return").isNotNull())
         .select("id", "timestamp", F.col("simple_return").alias("r")))
    r = r.withColumn("_chunk", S.bucket_of(F.col("timestamp"), chunk_seconds))
    if n_ids is None:
        n_ids = r.select("id").distinct().count()
    blocks = max(1, -(-n_ids // ids_per_block))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    spread = (r.withColumn("_block", block).withColumn("_other", other)
              .withColumn("_bi", F.least("_block", "_other")).withColumn("_bj", F.greatest("_block", "_other"))
              .drop("_other"))
    moments = spread.groupBy("_chunk", "_bi", "_bj").applyInPandas(_shared_moments, f"id_a string, id_b string, {MOMENTS}")
    # Arrow turns the NaN of pandas into null; no moment is ever missing, so a null is a NaN.
    moments = moments.fillna(math.nan, ["ma", "mb", "saa", "sbb", "sab"])
    merged = (moments.groupBy("id_a", "id_b")
              .agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("n", "ma", "mb", "saa", "sbb", "sab"))).alias("_chunks"))
              .withColumn("_a", F.col("_chunks")[0]["ma"]).withColumn("_b", F.col("_chunks")[0]["mb"])
              .withColumn("_da", _total(lambda c: c["n"] * (c["ma"] - F.col("_a"))) / F.col("n"))
              .withColumn("_db", _total(lambda c: c["n"] * (c["mb"] - F.col("_b"))) / F.col("n")))

    def off(c: Column, side: str) -> Column:
        """How far a chunk's mean lies from the pair's overall mean."""
        return c[f"m{side}"] - F.col(f"_{side}") - F.col(f"_d{side}")

    sums = merged.select(
        "id_a", "id_b", "n", *[_total(lambda c, x=x, y=y: c[f"s{x}{y}"] + c["n"] * off(c, x) * off(c, y)).alias(f"s{x}{y}")
                               for x, y in ("aa", "bb", "ab")])
    ratio = F.try_divide(F.col("sab"), F.sqrt("saa") * F.sqrt("sbb"))
    corr = F.when((F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0),
                  F.when(F.isnan(ratio), ratio).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))))
    return sums.select("id_a", "id_b", F.col("n").alias("observations"), corr.alias("correlation"))


RETURN_CORRELATIONS_SQL = f"""
WITH r AS ({HOURLY_RETURNS_SQL}),
v AS (SELECT id, timestamp, simple_return FROM r WHERE simple_return IS NOT NULL)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS observations,
       CASE WHEN count(*) >= 2 AND var_samp(a.simple_return) > 0 AND var_samp(b.simple_return) > 0
            THEN corr(a.simple_return, b.simple_return) END AS correlation
FROM v a JOIN v b ON a.timestamp = b.timestamp AND a.id < b.id
GROUP BY a.id, b.id
"""
