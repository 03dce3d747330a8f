"""Connected components of a link table, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import materialize


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each turn points the larger neighbours of every node at the smallest one it knows, then the
    smaller ones likewise, so that chains halve and end as stars. Nodes without links don't appear.
    """

    def turn(edges: DataFrame, larger: bool) -> DataFrame:
        ways = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if larger else edges
        ways = ways.toDF("node", "other")
        least = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        told = ways.join(least, "node")
        if larger:
            told = told.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        else:
            told = told.select(F.col("other").alias("high"), F.col("least").alias("low")).union(least.select("node", "least"))
        return told.where("high != low").distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        edges = materialize(turn(turn(edges, True), False), "component_edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
