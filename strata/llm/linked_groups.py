"""Connected groups of linked documents, found by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _towards_least(links: DataFrame) -> DataFrame:
    """Link ``a`` of every row, and ``b`` itself, to the least neighbour of ``b``; ``b`` is the centre."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    return links.join(least, "b").select("a", "b", F.least("least", "b").alias("least"))


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows ``id``, ``group`` (the least id of the connected group) for every id in the links ``a``, ``b``.

    Each round joins links with per-id minima; no id's neighbours are gathered
    in one place. Links of an id to itself and repeated links do no harm; links
    with a NULL end are left out. The number of rounds grows with the logarithm
    of the group size, and every round is written to the shared scratch folder.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = materialize(ends, "links"), None
    while True:
        # every larger neighbour of a centre goes to the centre's least neighbour
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("a > b").select("a", F.col("least").alias("b"))
        # every smaller neighbour of a centre, and the centre, go to the least one
        small = _towards_least(large.distinct().select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        now = materialize(step.where("a != b").distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("id"), F.col("b").alias("group")).union(now.select("b", "b").distinct())
