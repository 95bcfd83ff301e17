"""Connected components of links that do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of ``links`` (a, b); component is the smallest node reachable.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, until all components are stars.  The number of
    rounds grows with the logarithm of the longest chain.  A node with very
    many neighbours is summed up before it is shuffled, and its join can be
    split by the planner.  Self links are ignored; an empty table gives none.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    ).checkpoint()
    before = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = now
        both = stars.union(stars.select("b", "a")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low")).checkpoint()
        stars = both.join(low, "node").where("other > node").select("other", "low").toDF("a", "b").distinct().checkpoint()
        low = stars.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        smaller = stars.join(low, "a").where("b <> low").select("b", "low")
        stars = smaller.union(low.select("a", "low")).toDF("a", "b").distinct().checkpoint()
