"""Connected components of a large graph by repeated min-label rewiring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them.

    ``larger_only`` moves the neighbours above a node, otherwise those below it
    and the node itself.  The minimum is an aggregate joined back, so a node with
    very many neighbours is never gathered in one task.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.where("b > a").join(least, "a").select("b", "least")
    else:
        least = edges.groupBy("b").agg(F.min("a").alias("least"))
        moved = edges.join(least, "b").select(F.explode(F.array("a", "b")).alias("b"), "least")
    return moved.where("b > least").select(F.col("least").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all nodes of links ``(a, b)``.

    Links may repeat, point either way or at their own node; a node that occurs in
    no link to another node is not returned.  Every round at least halves long
    chains, and the rows of a round never outnumber twice the links.
    """
    edges = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    print_of = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while True:
        now = edges.agg(print_of.alias("p")).first().p
        if now == before or now[0] == 0:
            break
        before = now
        edges = saved(_towards_minimum(_towards_minimum(edges, larger_only=True), larger_only=False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
