"""Connected components of a graph of links, as repeated joins.

The large-star and small-star steps of Kiveris et al. (2014) relink each
node to the smallest node it can see. They never add links, and end when
every node points at its component's smallest node. Links stay distributed;
each round is kept in the session's checkpoint folder, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has two columns of one integer type; their order in a row,
    repeated rows and links of a node to itself don't matter, and links with
    a null are ignored. Returns ``node`` and ``root`` for every node that is
    linked to a smaller one; the smallest nodes have no row.
    """
    a, b = (F.col(name) for name in links.columns)
    found = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    found = found.checkpoint()
    while not _flat(found):
        found = _small_star(_large_star(found)).distinct().checkpoint()
    return found


def _flat(links: DataFrame) -> bool:
    """Whether every node has one root that is no node itself."""
    chained = links.join(links.select(F.col("node").alias("root")), "root", "left_semi")
    forked = links.groupBy("node").count().where("count > 1")
    return chained.isEmpty() and forked.isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node beside or at it."""
    sides = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = sides.groupBy("node").agg(F.min("root").alias("low"))
    return (
        sides.where("root > node")
        .join(lowest, "node")
        .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    others = links.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return others.unionByName(lowest.withColumnRenamed("low", "root"))
