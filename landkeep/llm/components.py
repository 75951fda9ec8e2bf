"""Connected components of a link table, and durable intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def durable(df: DataFrame) -> DataFrame:
    """The rows of df, written once to the session's checkpoint folder.

    Later steps read the written copy, so a lost executor costs no
    recomputation.  A local session without a checkpoint folder gets a new
    temporary one; a cluster session must name a shared folder in
    spark.checkpoint.dir.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b); root is the smallest node reachable.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Only minima are aggregated, so a node with very many links is counted
    where its links lie and never gathered in one task.
    """
    links = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = durable(smaller.where("a <> b").union(lowest.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b"), F.col("b")).distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a step changed anything."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())
