"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component: ``node, component`` for links ``a, b``.

    Each round links every node's larger neighbours to its smallest neighbour, then every
    node's smaller neighbours, and stops when a round changes nothing. Paths at least halve,
    so a chain of n links takes about log2(n) rounds. Links with a null end are left out.

    Rounds are checkpointed, so a lost executor repeats one round and not all of them. So is
    each node's smallest neighbour: Spark then splits the join where one node has most links.
    """
    links = links.where("a is not null and b is not null").select("a", "b").distinct().checkpoint()
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct()
        # A node keeps its smallest neighbour; its other neighbours are passed on to that one.
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        passed = larger.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link"))
        edges = passed.select("link.*").where("node != other").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    itself = links.select(F.explode(F.array("a", "b")).alias("node")).withColumn("component", F.col("node"))
    found = edges.withColumnRenamed("other", "component").unionByName(itself)
    return found.groupBy("node").agg(F.min("component").alias("component")).checkpoint()
