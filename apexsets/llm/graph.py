"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexsets.session import stable


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each linked id with the smallest id that links lead to: columns (id, component_id).

    Ids without a link to another id are left out, and so are null ids.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows.  Each step
    keeps at most as many links as there were, so a node with very many
    neighbours costs no more than its links.
    """
    pairs = stable(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _state(pairs)
    while True:
        both = pairs.union(pairs.select("lo", "hi"))
        least = both.groupBy("hi").agg(F.min("lo").alias("low"))
        least = least.select("hi", F.least("hi", "low").alias("low"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        pairs = stable(small.where("hi != lo").union(least).distinct())
        before, state = state, _state(pairs)
        if state == before:
            roots = pairs.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
            return pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(roots)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())
