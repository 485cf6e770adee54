"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeed.session import scratch_path


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of `edges` that has a neighbour.

    `edges` has two long columns, in any direction, with repeats allowed. The
    component is its smallest node. Each pass links every node's larger
    neighbours, then its smaller ones, to the smallest node in reach, until the
    edges form one star per component. A chain halves with every pass, so long
    chains need few. Every pass is written to the shared folder, which cuts the
    lineage and survives lost executors."""
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    links = links.where("node <> component").distinct()
    folder, step, seen = scratch_path(spark, "components"), 0, None
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        mark = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())
        if mark == seen:
            return links
        seen, step = mark, step + 1
        links = _to_smallest(_to_smallest(links, larger=True), larger=False)


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's larger (or smaller) neighbours to its smallest one."""
    near = links.select(F.col("node").alias("at"), F.col("component").alias("other"))
    if larger:
        near = near.union(near.select("other", "at"))
    low = near.groupBy("at").agg(F.min(F.least("at", "other")).alias("low"))
    found = near.join(low, "at")
    if larger:
        moved = found.where("other > at").select(F.col("other").alias("node"), F.col("low").alias("component"))
    else:
        moved = found.select(F.col("other").alias("node"), F.col("low").alias("component")).union(
            low.select("at", "low"))
    return moved.where("node <> component").distinct()
