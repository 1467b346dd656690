"""Connected components of a graph, with DataFrames.

Two alternating steps of one aggregation and one join each hang every node on
the smallest neighbour it knows: first the neighbours above a node, then those
below. The number of rounds grows with the logarithm of the longest path, not
with the path, and a node with very many links is only ever aggregated or
split by the join, never gathered. Each round is written to the session's
checkpoint folder, so a lost executor repeats that round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger import runtime


def _hang(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Links (high, low) in which every node of ``links`` hangs on the lowest
    neighbour of the node it was linked with."""
    return (
        links.join(lowest, "node")
        .where(F.col("other") != F.col("low"))
        .select(F.greatest("other", "low").alias("high"), F.least("other", "low").alias("low"))
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(a, component) for every node in a pair (a, b) of two different nodes:
    the smallest node that can be reached from it, itself included."""
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    stars, before = _saved(pairs.distinct()), None
    while True:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        above = _hang(both.where(F.col("other") > F.col("node")), lowest).distinct()
        down = above.select(F.col("high").alias("node"), F.col("low").alias("other"))
        lowest = down.groupBy("node").agg(F.min("other").alias("low"))
        below = _hang(down, lowest).unionByName(lowest.select(F.col("node").alias("high"), "low"))
        stars = _saved(below.distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("low").alias(a), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias(a), F.col("low").alias("component")).unionByName(roots)


def _saved(df: DataFrame) -> DataFrame:
    path = runtime.fresh_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def min_label_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every left node of ``edges``, pairs (left, right):
    the smallest left node connected with it over shared right-hand values.
    Each right-hand value first becomes a star around its smallest left node,
    so one that very many nodes share adds one link for each of them."""
    nodes = edges.select(left, right).distinct()
    centres = nodes.groupBy(right).agg(F.min(left).alias("centre"))
    links = nodes.join(centres, right).select(left, "centre")
    found = connected_components(links, left, "centre")
    return (
        nodes.select(left)
        .distinct()
        .join(found, left, "left")
        .select(left, F.coalesce("component", left).alias("component"))
    )
