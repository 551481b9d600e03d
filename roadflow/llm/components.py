"""Intermediate tables in the cluster's shared folder, and connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so a lost executor costs no recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): the smallest node it is connected with.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Every
    step is one grouped minimum and one join, so a node with many neighbours
    is never gathered in one place. Edges from a node to itself keep it in the result.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    links, before = _distinct_links(edges.select("a", "b")), None
    while True:
        links = saved(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Every link now points from a larger node to a smaller one.
        smaller = _to_smallest(_distinct_links(larger))
        links = _distinct_links(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")))
    return (nodes.distinct().join(links.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("root")))


def _distinct_links(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with low, the smallest of a and all its partners."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(low, "a")
