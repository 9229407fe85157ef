"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.runtime import materialize

#: Graphs of fewer links are worked on by few tasks, each with about so many links.
SMALL, PER_TASK = 1_000_000, 20_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's connected component.

    ``links`` has two columns of node ids; direction, repeats and self-links don't matter. Returns
    ``node, component`` for every node with a link to another one. Large-star and small-star steps
    alternate until nothing changes: each replaces a node's links by links to its smallest
    neighbour, so the links shrink to stars in a number of rounds that grows with the logarithm of
    the longest path. Smallest neighbours are aggregated before they are joined back, so a node
    with very many links is combined in the map tasks.

    Every task of a round leaves files for the next step, so a round over a small graph would cost more disk for files than for links if it had as many tasks as the
    session has shuffle partitions. The number of tasks follows that of the links there.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = state
        tasks = state[0] // PER_TASK + 2 if state[0] < SMALL else None
        edges = _gather(edges, tasks)
        both = edges.union(edges.select("v", "u"))
        smallest = _gather(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), tasks)
        large = _gather(both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")), tasks)
        large = _gather(large.distinct(), tasks)
        smallest = _gather(large.groupBy("u").agg(F.min("v").alias("m")), tasks)
        small = _gather(large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")), tasks)
        edges = materialize(_gather(small.union(smallest).distinct(), tasks))


def _gather(df: DataFrame, tasks: int | None) -> DataFrame:
    return df if tasks is None else df.coalesce(tasks)


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, component``, as :func:`connected_components` returns them) joined by ``links`` between components; a node without a group is its own."""
    merged = connected_components(links).toDF("component", "whole")
    return groups.join(merged, "component", "full").select(F.coalesce("node", "component").alias("node"), F.coalesce("whole", "component").alias("component"))
