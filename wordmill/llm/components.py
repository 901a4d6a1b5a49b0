"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node (``node``, ``component``) of the edges ``a``, ``b``.

    Each round replaces the edges so that every node hangs on the smallest node near it, first from the side
    of the larger neighbours, then of the smaller ones.  The number of edges never grows, and the rounds grow
    with the logarithm of the size.  Each round is cut off with a checkpoint in the shared folder.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    seen = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        small = _hang(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = small.where("a > b").distinct().checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hang(links: DataFrame) -> DataFrame:
    """Add the smallest of a node and its neighbours to each edge that leaves it."""
    least = links.groupBy("a").agg(F.min("b").alias("nearest")).select("a", F.least("a", "nearest").alias("least"))
    return links.join(least, "a")
