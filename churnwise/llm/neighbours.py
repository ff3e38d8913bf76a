"""Nearest neighbours through a permutation index.

A vector is represented by its nearest pivots, in order. Each pivot's inverted
file lists the vectors that have it among their nearest, with its rank. Vectors
that see the pivots in a similar order are near each other: candidates are
ranked by Spearman's footrule between the orders, summed while the files of the
query's pivots are read, and the best are ranked again by the true measure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 1024  # fitted on a sample of this many vectors
ORDERED = 64  # nearest pivots that represent a vector
CANDIDATE_SHARE = 0.1  # of the vectors, ranked again by the true measure
LEAST_CANDIDATES = 1000
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
FOUND = "query_id bigint, vec_id bigint, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _orders(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first.

    ``extra`` lifts vectors to one length, after which the nearest by distance
    is the one with the largest inner product.
    """
    near = np.hstack([vectors, extra[:, None]]) @ pivots.T - (pivots ** 2).sum(1) / 2
    keep = min(ORDERED, len(pivots))
    top = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def _search(queries: pa.Table, stored: pa.Table, pivots: np.ndarray, longest: float, count: int) -> pa.Table:
    if not queries.num_rows or not stored.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    stored = stored.sort_by("vec_id")
    ids, vectors = stored.column("vec_id").to_numpy(), _matrix(stored.column("vector"))
    lift = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(1)))
    orders = _orders(vectors, lift, pivots)
    ordered = orders.shape[1]
    # inverted files: for each pivot the vectors that it represents and its rank there
    posting = np.argsort(orders.ravel(), kind="stable")
    starts = np.searchsorted(orders.ravel()[posting], np.arange(len(pivots) + 1))
    listed, ranks = posting // ordered, (posting % ordered).astype(np.float64)
    asked, wanted = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector"))
    wanted_orders = _orders(wanted, np.zeros(len(wanted)), pivots)
    size = min(len(ids), max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * len(ids))) + 1)
    out = []
    for query, vector, order in zip(asked, wanted, wanted_orders):
        files = [slice(starts[p], starts[p + 1]) for p in order]
        # a shared pivot lowers the footrule by twice (ordered - the larger of its two ranks)
        gain = np.concatenate([ordered - np.maximum(ranks[f], rank) for rank, f in enumerate(files)])
        near = np.bincount(np.concatenate([listed[f] for f in files]), weights=gain, minlength=len(ids))
        some = np.sort(np.argpartition(-near, size - 1)[:size]) if size < len(ids) else np.arange(len(ids))
        some = some[ids[some] != query]
        scores = np.einsum("ij,j->i", vectors[some], vector)
        best = np.lexsort((ids[some], -scores))[:count]
        out.append((np.full(len(best), query), ids[some][best], scores[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``count`` found nearest to each query by inner product: ``query_id, rank, vec_id, score``.

    Ties go to the smaller id, and a query never finds its own id. Vectors that
    are null, empty or zero, or that hold a null or a number that is not finite,
    take no part, nor do rows without an id; of rows that repeat an id the
    smallest vector counts. All vectors must have one length.
    Of equal vectors only the ``count`` + 1 smallest ids are indexed, since no
    other can be among the nearest. Blocks of queries meet blocks of vectors,
    so no task holds more than one of each. Other columns are not read.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        rows = df.select(F.col(id_col).cast("bigint").alias("vec_id"), vector.alias("vector")).where(
            F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    known, asked = usable(vectors), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = known.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()["vector"]
    blocks, query_blocks = -(-rows // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    points = np.array(sample.tolist(), dtype=np.float64).reshape(len(sample), -1)
    lifted = np.hstack([points, np.sqrt(np.maximum(0, (longest or 0) ** 2 - (points ** 2).sum(1)))[:, None]])
    shared = vectors.sparkSession.sparkContext.broadcast(lifted)  # PIVOTS vectors

    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = known.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)

    def spread(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0]),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint"))).alias(names[1]))

    left = spread(asked, query_blocks, blocks, ("queries", "block")).groupBy("queries", "block")
    right = spread(indexed, blocks, query_blocks, ("block", "queries")).groupBy("queries", "block")
    found = left.cogroup(right).applyInArrow(
        lambda a, b: _search(a, b, shared.value, longest or 0.0, count), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
