"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``).

    ``root`` is the smallest node reachable.  In each round a node takes the smallest root
    among its neighbours' and then the root of that root, so long chains halve.  A round is
    written before the next, and rounds end when no root changes.
    """
    both = keep(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                .distinct(), "links")
    roots = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        offers = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("offer"))
        hooked = roots.join(offers, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "offer").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = keep(hooked.join(above, "next").select("node", F.least("next", "top").alias("root"), "old"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return roots
