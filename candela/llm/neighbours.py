"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation turns a unit vector, and the hash is the signed axis
that comes closest to it. Near vectors often share their axis. Each of several
tables has rotations of its own; a query looks into the buckets of its closest
axes in every table, and what it meets there is compared exactly.

Directions alone say little where vectors crowd around one of them or differ in
length. So they are taken from the middle of the table, and lengths count too:
``|x - q|**2 = |q|**2 - 2 * (q @ x - |x|**2 / 2)``, and the bracket is the product
of ``x`` and ``q`` with one component more, ``(m - |x|**2) / (2 * p)`` and ``p``,
up to a constant.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.tables import read_corpus, small_side
from candela.session import materialize


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def middle(vectors: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Centre of the vectors, median of their squared distances from it, and the weight ``p`` that suits their spread."""
    centre = np.median(vectors, axis=0)
    low, median, high = np.quantile(((vectors - centre) ** 2).sum(axis=1), [0.16, 0.5, 0.84])
    return centre, median, np.sqrt((high - low) / 4)


def lifted(vectors: np.ndarray, around: tuple[np.ndarray, float, float], ask: bool, table: int, seed: int) -> np.ndarray:
    """Vectors seen from the middle, their further component added along a pseudo-random direction of the table.

    For very long vectors it is held at their length, which keeps their direction visible.
    """
    centre, median, weight = around
    along = np.random.default_rng([seed, table, len(centre), 1]).normal(size=len(centre))
    moved = vectors - centre
    square = (moved ** 2).sum(axis=1)
    more = np.full(len(moved), weight) if ask else np.maximum((median - square) / (2 * weight), -np.sqrt(square)) if weight else 0 * square
    return moved + more[:, None] * along / np.linalg.norm(along)


def closeness(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How close each vector's direction comes to each signed axis of a table: the positive axes, then the negative ones."""
    width = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (3, width))
    turned = np.zeros((len(vectors), width))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    turned[:, :vectors.shape[1]] = np.nan_to_num(vectors / np.where(length > 0, length, 1), posinf=0, neginf=0)
    for sign in signs:
        turned = hadamard(turned * sign)
    return np.concatenate([turned, -turned], axis=1)


def usable(vector: Column) -> Column:
    """Neither null, empty nor all zero, and every component a finite number."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, tables: int = 16, probes: int = 3,
            least_candidates: int = 1000, block: int = 20_000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is the condition on
    it that makes a row a query. Candidates are all rows but the query's own,
    nearness is Euclidean distance in double precision, and ties go to the
    smaller ``vec_id``. Vectors that are null, zero or hold a null or non-finite
    component take no part, and only vectors with equally many components are
    compared.

    Every row is in one bucket of each of ``tables`` tables, and a query looks
    into ``probes`` buckets of each. In tables so short that these would hold
    fewer than twice ``least_candidates`` rows it looks into more, up to all of
    them. The comparison runs inside the buckets, which give back their ``k``
    nearest to each query; no pairs leave a task otherwise. Buckets of more than
    ``block`` rows are dealt over several tasks, each of which sees the queries.

    A query that still met fewer than ``least_candidates`` rows, or than ``k`` a
    table, is compared with all rows, so it gets ``k`` neighbours if there are
    as many.
    """
    rows = materialize(vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(queries, F.lit(False)).alias("query")), "vectors")
    count = max(1, rows.count())
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count)) < 2000).select("embedding").collect()
    by_width = defaultdict(list)
    for row in drawn:
        by_width[len(row[0])].append(row[0])
    around = {width: middle(np.array(own)) for width, own in by_width.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for width in np.unique(np.diff(np.asarray(whole.column("embedding").offsets))):
                sizes = np.diff(np.asarray(whole.column("embedding").offsets))
                batch = whole.filter(pa.array(sizes == width))
                found = np.asarray(batch.column("embedding").flatten()).reshape(-1, width)
                asks = np.flatnonzero(np.asarray(batch.column("query")))
                seen_from = around.get(int(width), (np.zeros(width), 0.0, 0.0))
                for table in range(tables):
                    close = closeness(lifted(found, seen_from, False, table, seed), table, seed)
                    asked = closeness(lifted(found[asks], seen_from, True, table, seed), table, seed)
                    axes = close.shape[1]
                    looks = max(probes, -(-axes * 2 * least_candidates // (count * tables)))
                    looks = axes if count <= least_candidates else min(axes, looks)
                    best = np.argpartition(-asked, looks - 1, axis=1)[:, :looks] if len(asks) else np.zeros((0, looks), int)
                    for owner, bucket, ask in ((np.arange(len(found)), close.argmax(axis=1), False),
                                               (np.repeat(asks, looks), best.ravel(), True)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(((int(width) * tables + table) * (1 << 20) + bucket).astype(np.int64)),
                             pa.array(np.full(len(owner), ask)), batch.column("vec_id").take(pa.array(owner)),
                             batch.column("embedding").take(pa.array(owner))], ["bucket", "ask", "vec_id", "embedding"])

    placed = rows.mapInArrow(place, "bucket long, ask boolean, vec_id long, embedding array<double>")
    full = materialize(placed.where("not ask").groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > block)
                       .select("bucket", F.ceil(F.col("n") / block).alias("parts")), "full-buckets")
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = (placed.join(small_side(full), "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.when(F.col("ask"), every).otherwise(
                 F.array(F.pmod(F.xxhash64("vec_id"), F.col("parts")))))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: a bucket's own vectors, then its queries.

        Each query's neighbours are followed by a row without ``vec_id`` that says how many vectors it met.
        """
        here, ids, held = None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("bucket", "part", "ask")), strict=True))
            vec_ids = np.asarray(batch.column("vec_id"))
            lists = batch.column("embedding")
            at, flat = np.asarray(lists.offsets), np.asarray(lists.values)
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i == j:
                    continue
                own = flat[at[i]:at[j]].reshape(j - i, -1)
                if keys[i][:2] != here:
                    here, ids, held = keys[i][:2], [], []
                if not keys[i][2]:
                    ids.append(vec_ids[i:j])
                    held.append(own)
                elif ids:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    for query_id, query in zip(vec_ids[i:j].tolist(), own, strict=True):
                        distance = np.sqrt(((held[0] - query) ** 2).sum(axis=1))
                        own_row = ids[0] == query_id
                        distance[own_row] = np.inf
                        if len(distance) > k:
                            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
                        else:
                            near = np.arange(len(distance))
                        near = near[np.lexsort((ids[0][near], distance[near]))][:k]
                        near = near[np.isfinite(distance[near])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near) + 1, query_id)), pa.array([*ids[0][near].tolist(), None], pa.int64()),
                             pa.array([*distance[near].tolist(), None], pa.float64()),
                             pa.array([0] * len(near) + [int((~own_row).sum())], pa.int64())],
                            ["query_id", "vec_id", "score", "met"])

    def compared(placed: DataFrame) -> DataFrame:
        return (placed.select("bucket", "part", "ask", "vec_id", "embedding").repartition("bucket", "part")
                .sortWithinPartitions("bucket", "part", "ask")
                .mapInArrow(compare, "query_id long, vec_id long, score double, met long"))

    def closest(found: DataFrame) -> DataFrame:
        """The ``k`` nearest from rank 1 on; rank 0 is the row that says how many were met."""
        order = Window.partitionBy("query_id").orderBy(F.col("vec_id").isNotNull(), "score", "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"), F.sum("met").alias("met"))
                .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") <= k))

    found = materialize(closest(compared(dealt)), "neighbours")
    served = found.where((F.col("rank") == 0) & (F.col("met") >= max(least_candidates, k * tables)))
    lonely = materialize(rows.where("query").join(served.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
                         .select("vec_id", "embedding"), "lonely-queries")
    if not lonely.isEmpty():
        blocks = count // block + 32  # so that short tables are shared out too
        of_width = F.size("embedding").cast("long").alias("bucket")
        everything = rows.select(of_width, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("part"), F.lit(False).alias("ask"),
                                 "vec_id", "embedding")
        asking = lonely.select(of_width, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("part"),
                               F.lit(True).alias("ask"), "vec_id", "embedding")
        found = closest(found.select("query_id", "vec_id", "score", "met").union(compared(everything.union(asking))))
    return found.where("rank > 0").select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
