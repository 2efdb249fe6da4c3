"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import stored


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """The smallest node that each node of ``edges`` can reach.

    ``edges`` has two columns of one type, the ends of each undirected edge; repeated
    edges, loops and edges with a null end add nothing. Returns (node, component) with
    one row for each node that has an edge to another one; an empty graph gives no rows.

    A large-star step hangs a node's larger neighbours on its smallest neighbour, a
    small-star step does so with its smaller ones. Both keep the components, and they
    end in one star around each component's smallest node. Only smallest neighbours are
    gathered for a node, and its edges meet them in a join that adaptive execution can
    split, so one node may hold any share of the edges. Each round is stored.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(pairs.where("a != b").distinct(), job)
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        if not now[0]:
            break
        edges = stored(_small_star(_large_star(edges)), job)
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionAll(edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to each (node, other) the smallest other end of that node's edges.

    The keys are wrapped in a struct so that the join deals both sides anew instead of
    keeping the aggregation's partitions: only then can a node with many edges be split.
    """
    smallest = edges.groupBy("node").agg(F.min("other").alias("low")).select(F.struct("node").alias("key"), "low")
    return edges.withColumn("key", F.struct("node")).join(smallest, "key").drop("key")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    return (_with_smallest(both).where("other > node")
            .select(F.col("other").alias("a"), F.least("node", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    hung = _with_smallest(down).select(
        F.explode(F.array(F.struct(F.col("other").alias("a"), F.col("low").alias("b")),
                          F.struct(F.col("node").alias("a"), F.col("low").alias("b")))).alias("edge"))
    return hung.select("edge.a", "edge.b").where("a != b").distinct()
