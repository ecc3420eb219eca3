"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``: long).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest
    of them.  What is left is one star per component.  Each round writes its
    links to the shared folder, which keeps the plan short.

    Returns ``node`` and ``component`` for every node but the components'
    smallest ones; nodes without links, self-links and nulls have no row.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, mark = _round(links.distinct())
    while True:
        before = mark
        both = links.union(links.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        outward = (both.join(least, "high").where("low > high")
                   .select(F.col("low").alias("high"), F.least("high", "least").alias("low")))
        least = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = (outward.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                  .where("high != low"))
        links, mark = _round(inward.distinct())
        if mark == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _round(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = stored(links, "links")
    mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return links, tuple(mark)
