"""Connected components of a graph held as a DataFrame of edges.

Alternates two steps, each a grouped minimum and a join: every node passes
its smallest neighbour to its larger neighbours, then to its smaller ones.
The edges turn into stars around each component's smallest node in a number
of steps that grows with the logarithm of the longest path.  Nothing is
collected; each step is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymetrics.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # every edge points from the larger node u to the smaller node v
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Loops and repeated edges are allowed; edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(u), F.col(v)
    edges = (edges.where(a.isNotNull() & b.isNotNull())
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    loops = edges.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    stars = edges.where("u != v")
    before, now = None, _state(stars)
    while now != before:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, now = now, _state(stars)
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.union(centres).union(loops).groupBy("node").agg(F.min("component").alias("component"))
