"""Exact search for the largest inner products with ball trees, shard by shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import read, stored

#: Vectors that one tree holds and queries that search it together, about.
SHARD_ROWS, QUERY_ROWS = 20_000, 4_000
#: Vectors up to which a node of a tree isn't divided. One matrix product scores them all,
#: which costs less than further nodes.
LEAF_ROWS = 1_000


class _Ball:
    """A node of a ball tree: all its vectors lie within ``radius`` of ``center``."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows].astype(float)
        self.rows, self.parts = rows, ()
        self.center = own.mean(axis=0)
        away = np.linalg.norm(own - self.center, axis=1)
        self.radius = away.max()
        if len(rows) > LEAF_ROWS and self.radius > 0:
            far = own[away.argmax()]
            side = own @ (own[np.linalg.norm(own - far, axis=1).argmax()] - far)
            order = side.argsort(kind="stable")
            self.parts = tuple(_Ball(vectors, rows[part]) for part in np.array_split(order, 2))

    def bound(self, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """No vector of the ball has a larger inner product with a query than this.
        A small share is added for what floating-point arithmetic may lose."""
        reach = np.linalg.norm(self.center) + self.radius
        return queries @ self.center + lengths * self.radius + 1e-9 * lengths * reach


class _Search:
    """The best k rows of a shard for each of a block of queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 floor: np.ndarray, k: int):
        self.vectors, self.ids, self.queries, self.own, self.k = vectors, ids, queries, own, k
        self.plain = queries.astype(float)
        self.lengths = np.linalg.norm(self.plain, axis=1)
        self.floor = floor.astype(float)
        low = np.iinfo(np.int64)
        self.scores = np.full((len(queries), k), low.min)
        self.found = np.full((len(queries), k), low.max)
        self.exact = self.lengths.max(initial=0) * np.linalg.norm(vectors.astype(float), axis=1).max() < 2**52
        top = _Ball(vectors, np.arange(len(vectors)))
        self.visit(top, np.arange(len(queries)), top.bound(self.plain, self.lengths))

    def visit(self, ball: _Ball, asking: np.ndarray, bounds: np.ndarray) -> None:
        """Search the ball for the queries whose k-th score it could still reach; each
        query goes first to the half with the larger bound."""
        asking = asking[bounds >= np.maximum(self.floor[asking], self.scores[asking, -1])]
        if not len(asking):
            return
        if not ball.parts:
            self.compare(ball.rows, asking)
            return
        (a, b), q, n = ball.parts, self.plain[asking], self.lengths[asking]
        in_a, in_b = a.bound(q, n), b.bound(q, n)
        first = in_a >= in_b
        for ball_, bound, which in ((a, in_a, first), (b, in_b, ~first), (b, in_b, first), (a, in_a, ~first)):
            self.visit(ball_, asking[which], bound[which])

    def compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        """Put the rows that reach a query's k-th score among its best."""
        if self.exact:  # whole numbers below 2 ** 53 are exact in floating point, and faster
            scores = (self.plain[asking] @ self.vectors[rows].astype(float).T).astype(np.int64)
        else:
            scores = self.queries[asking] @ self.vectors[rows].T
        low, k = np.iinfo(np.int64).min, self.k
        scores[self.ids[rows] == self.own[asking, None]] = low
        least = np.maximum(self.scores[asking, -1], low + 1)
        if len(rows) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        query, row = np.nonzero(scores >= least[:, None])
        if not len(query):
            return
        # The k best so far and the new ones, by query, then score, then id.
        held = np.arange(len(asking))
        of = np.concatenate((np.repeat(held, k), query))
        scores = np.concatenate((self.scores[asking].ravel(), scores[query, row]))
        ids = np.concatenate((self.found[asking].ravel(), self.ids[rows[row]]))
        order = np.lexsort((ids, ~scores, of))
        best = order[np.searchsorted(of[order], held)[:, None] + np.arange(k)]
        self.scores[asking], self.found[asking] = scores[best], ids[best]


def _matrix(rows: pa.Table, name: str) -> np.ndarray:
    """The lists of a column as rows of whole numbers, zeros behind the shorter ones."""
    lists = rows.column(name).to_pylist()
    out = np.zeros((len(lists), max(map(len, lists), default=0)), np.int64)
    for i, x in enumerate(lists):
        out[i, : len(x)] = x
    return out


def _search(k: int):
    def run(key: tuple, shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        a, b = _matrix(shard, "vector"), _matrix(queries, "query")
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
        own = queries.column("query_id").to_numpy()
        found = _Search(a, shard.column("vec_id").to_numpy(), b, own, queries.column("floor").to_numpy(), k)
        real = found.scores > np.iinfo(np.int64).min
        return pa.table({"query_id": np.repeat(own, real.sum(axis=1)), "vec_id": found.found[real],
                         "score": found.scores[real]})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query; Spark cuts to k before the shuffle as well."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query vector the ``k`` others with the largest inner product.

    Components x count as floor(scale * x), so scores are exact whole numbers. Returns
    query_id, rank (from 1), vec_id, score; equal scores go to the smaller vec_id.

    Vectors without id, null ones and those that hold a null, infinite or undefined
    component take no part. Of rows that repeat both id and vector one counts; a query
    never finds a row with its own id. Missing components of shorter vectors count as 0.
    With fewer than k other rows all of them are returned; an empty table gives no rows.
    Scores must fit 64 bits.

    Every shard of the vectors gets a ball tree, and every block of queries searches every
    shard, so a task's size stays the same however many of either there are. A first round
    searches one shard for each query; its k-th score lets the other shards skip most nodes.
    """
    x = F.col("vector")
    held = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
    held = held.where(F.col("vec_id").isNotNull() & x.isNotNull() & F.coalesce(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)))
    whole = stored(held.withColumn("vector", F.transform(x, lambda v: F.floor(v * scale)))
                   .dropDuplicates(["vec_id", "vector"]), "top-products")
    n, asking = whole.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asking // QUERY_ROWS) or 1
    place = F.xxhash64("vec_id", "vector")
    candidates = whole.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int"))
    near = F.pmod(place, F.lit(shards)).cast("int")
    queries = whole.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), near.alias("near"),
        F.pmod(F.shiftright(place, 20), F.lit(blocks)).cast("int").alias("block"))
    every_block, every_shard = (F.explode(F.sequence(F.lit(0), F.lit(m - 1))) for m in (blocks, shards))

    def searched(asked: DataFrame) -> DataFrame:
        return (candidates.select("vec_id", "vector", "shard", every_block.alias("block")).groupBy("shard", "block")
                .cogroup(asked.groupBy("shard", "block")).applyInArrow(_search(k), "query_id long, vec_id long, score long"))

    lowest = float(-2**63)
    first = stored(searched(queries.select("query_id", "query", "block", F.col("near").alias("shard"),
                                           F.lit(lowest).alias("floor"))), "top-products")
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    floors = (first.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n"))
              .where(F.col("n") >= k).drop("n"))
    rest = (queries.join(floors, "query_id", "left")
            .select("query_id", "query", "block", F.coalesce("floor", F.lit(lowest)).alias("floor"), "near",
                    every_shard.alias("shard")).where("shard != near").drop("near"))
    return _best(first.unionByName(searched(rest)), k).select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
