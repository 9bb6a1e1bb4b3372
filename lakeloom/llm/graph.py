"""Connected components of a link table, and tables kept between steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """`df` written as Parquet in the session's shared folder and read back: a short lineage that
    outlives lost executors."""
    path = f"{work_root(df.sparkSession)}/step"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b): component is the least node reachable.

    Each round hangs every node under its least neighbour, jumps twice along these parents and
    carries the links over to them, so the graph shrinks until no link is left. Groups are
    reduced by `min`, which combines before the shuffle, so a node may have any number of links.
    Links of a node to itself and repeated links change nothing."""
    links = saved(links.select("a", "b").filter("a != b").distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        parents = parents.select("node", F.least("node", "least").alias("parent"))
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        parents = saved(parents.join(up, "parent").select("node", F.col("grand").alias("parent")))
        steps.append(parents)
        to = lambda name: parents.select(F.col("node").alias(name), F.col("parent").alias(f"{name}_up"))
        moved = links.join(to("a"), "a").join(to("b"), "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
        links = saved(moved.filter("a != b").distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # A node that is still linked after a round is in the next round's table, by its parent.
    found = steps[-1].withColumnRenamed("parent", "component")
    for parents in reversed(steps[:-1]):
        later = found.withColumnRenamed("node", "parent")
        found = parents.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return found
