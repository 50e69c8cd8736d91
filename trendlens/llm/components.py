"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.written import written


def _spread(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node on its smallest one: the larger neighbours, or the smaller and the node."""
    both = edges.select("a", "b")
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("root"))
    hung = both.join(least, both.a == least.node)
    if larger:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def smallest_reachable(edges: DataFrame, a: str, b: str) -> DataFrame:
    """For each node with a link, ``node`` and ``root``: the smallest node that links lead to.

    Links have no direction; those of a node to itself, or with a null end, don't
    count.  Every pass replaces links by links to smaller nodes, until each
    node hangs on its root.  Counts and minima are combined before the shuffle,
    so a node with very many links is no burden.
    """
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, state = written(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        links = written(_spread(_spread(links, larger=True), larger=False), "links")
