"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``): ``node`` and ``component``, the smallest node it can reach.

    In each round every node merges into the neighbour, or itself, whose hash
    is smallest; the hash changes with the round, so long chains also shrink by
    a constant factor. Only minima per node are shuffled, never the neighbours
    of a node together. Links with a null end or from a node to itself are
    allowed and join nothing.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = stored(links.distinct(), "links")
    merged = stored(edges.selectExpr("a AS node", "a AS root").union(edges.selectExpr("b", "b")).distinct(), "roots")
    turn = 0
    while not edges.where("a <> b").isEmpty():
        turn += 1
        before = edges, merged
        edges = edges.where("a <> b")
        pull = F.struct(F.xxhash64("to", F.lit(turn)).alias("h"), F.col("to"))
        both = edges.selectExpr("a AS node", "explode(array(a, b)) AS to").union(edges.selectExpr("b", "explode(array(a, b))"))
        step = stored(both.groupBy("node").agg(F.min(pull)["to"].alias("to")), "merges")
        merged = stored(merged.join(step.withColumnRenamed("node", "root"), "root", "left").selectExpr("node", "coalesce(to, root) AS root"), "roots")
        edges = (
            edges.join(step.toDF("a", "a_to"), "a").join(step.toDF("b", "b_to"), "b")
            .selectExpr("least(a_to, b_to) AS a", "greatest(a_to, b_to) AS b").where("a <> b").distinct()
        )
        edges = stored(edges, "links")
        discard(*before, step)
    discard(edges)
    smallest = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(smallest, "root").select("node", "component")
