"""Connected components of a graph held as a table of links, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolespan.llm.common import saved


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Links never grow in number, and all end up as
    stars around the smallest node of their component after few rounds. Smallest neighbours are
    aggregated before they are joined to the links, so a node with very many links is no single
    task's work. Links with a null end are ignored.
    """
    links = links.toDF("a", "b").where("a != b")
    links = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        # larger neighbours of each node go to the smallest of its neighbours and itself
        least = links.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("least"))
        low = links.join(least, "v", "left").select("u", F.coalesce("least", "v").alias("v")).distinct()
        # smaller neighbours of each node, and the node itself, go to the smallest of them
        least = low.groupBy("u").agg(F.min("v").alias("least"))
        others = low.join(least, "u").where("v != least").select("v", "least")
        links = saved(least.union(others).toDF("u", "v").distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
