"""Distributed union-find: connected components of a table of links.

Links are rewritten in rounds until every node points at the smallest node it can
reach.  A round first hangs the larger neighbours of each node under its smallest
neighbour, then does the same with the smaller ones, so chains shrink by a
constant factor and the number of rounds grows with the logarithm of the longest
chain.  Only minima are gathered per node, so a hub with a third of all links is
summed up before it is shuffled, and each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.tables import settled


def _settled_down(links: DataFrame) -> bool:
    """Whether every node has one link only, to a node that hangs under no other."""
    # A root is listed as its own lowest, so one that hangs under another has two.
    ends = links.select(F.explode(F.array("node", "low")).alias("node"), "low")
    return ends.groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most")).where("least < most").isEmpty()


def _larger_under_smallest(links: DataFrame) -> DataFrame:
    turned = F.struct(F.col("low").alias("node"), F.col("node").alias("low"))
    both = links.select(F.inline(F.array(F.struct("node", "low"), turned)))
    lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("lowest"))
    return (
        both.join(lowest, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        .distinct()
    )


def _smaller_under_smallest(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "node").where("low > lowest").select(F.col("low").alias("node"), "lowest")
    return lowest.union(moved).toDF("node", "low").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; ``component`` is its smallest reachable node.

    Links have no direction.  Repeated links and links of a node with itself
    change nothing; links with a NULL end are ignored.  Nodes without a link to
    another node do not appear.
    """
    a, b = F.col(left), F.col(right)
    links = settled(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    while not _settled_down(links):
        links = settled(_smaller_under_smallest(_larger_under_smallest(links)))
    roots = links.select(F.col("low").alias("node"), "low").distinct()
    return links.union(roots).toDF("node", "component")
