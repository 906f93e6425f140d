"""Maximal sets and related set-level operators on rows of canonical sets.

Input rows carry a canonical item array (``items``: distinct, ascending,
non-empty) and any grouping columns.  Outputs are set-level tables; callers
join them back to rows by the canonical text or array where they need rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.itemsets import itemset_text
from ..session import stored as stable
from .containment import (
    DEFAULT_PART_SETS,
    containment_join,
    dominated_sids,
    maximal_set_table,
    set_table,
)


def maximal_sets(rows: DataFrame, items: str = "items", by: Sequence[str] = (),
                 salt_rows: int = DEFAULT_PART_SETS) -> DataFrame:
    """Distinct sets per group that no set of the same group strictly contains.

    Returns ``(by..., items, itemset, n)``.  Repeated rows, row order and
    partitioning never change the result; equal sets never dominate each other.
    """
    by = list(by)
    sets = set_table(rows, items, by, checkpoint=False)
    return (maximal_set_table(sets, by, salt_rows)
            .select(*by, "items", itemset_text("items").alias("itemset"), "n"))


def strict_superset_pairs(rows: DataFrame, items: str = "items", by: Sequence[str] = (),
                          salt_rows: int = DEFAULT_PART_SETS) -> DataFrame:
    """All pairs of distinct sets ``(by..., sub_items, super_items)`` with sub ⊊ super."""
    by = list(by)
    sets = set_table(rows, items, by)
    pairs = containment_join(sets, sets, by, strict=True, salt_rows=salt_rows)
    sub = sets.select(F.col("sid").alias("sub_sid"), F.col("items").alias("sub_items"))
    sup = sets.select(F.col("sid").alias("super_sid"), F.col("items").alias("super_items"))
    return pairs.join(sub, "sub_sid").join(sup, "super_sid").select(*by, "sub_items", "super_items")


def covering_pairs(small: DataFrame, large: DataFrame, items: str = "items", by: Sequence[str] = (),
                   strict: bool = False, salt_rows: int = DEFAULT_PART_SETS) -> DataFrame:
    """Pairs of distinct sets ``(by..., sub_items, super_items)``: a set of
    ``small`` inside a set of ``large`` (equality included unless ``strict``)."""
    by = list(by)
    left = set_table(small, items, by)
    right = set_table(large, items, by)
    pairs = containment_join(left, right, by, strict=strict, salt_rows=salt_rows)
    sub = left.select(F.col("sid").alias("sub_sid"), F.col("items").alias("sub_items"))
    sup = right.select(F.col("sid").alias("super_sid"), F.col("items").alias("super_items"))
    return pairs.join(sub, "sub_sid").join(sup, "super_sid").select(*by, "sub_items", "super_items")


def merge_maximal(results: DataFrame, items: str = "items", by: Sequence[str] = ()) -> DataFrame:
    """Merge maximal results of shards (days, files, runs) into one result.

    The maximal sets of a union are the maximal sets of the union of the
    shards' maximal sets, so shard results can be merged without the rows.
    """
    return maximal_sets(results, items, by)


def merge_new_sets(maximal: DataFrame, new_rows: DataFrame, items: str = "items",
                   salt_rows: int = DEFAULT_PART_SETS) -> DataFrame:
    """Maximal sets of ``maximal`` (already maximal, e.g. yesterday's result)
    together with the sets of ``new_rows``: ``(items, itemset, n)``.

    Because ``maximal`` is an antichain, only two questions remain: which new
    sets lie inside another set of the pool, and which old sets lie inside a
    new set.  The second join probes each old set by its rarest item among
    the *new* sets' postings; an old set holding any item the new rows lack
    gets no candidate at all.  The work therefore follows the size of the new
    rows, not of the accumulated result.
    """
    old = maximal.select(F.col(items).alias("items"))
    new = new_rows.select(F.col(items).alias("items"))
    pool = set_table(old.unionByName(new), "items")
    fresh = stable(pool.join(new.distinct(), "items", "left_semi"))
    beaten_new = containment_join(fresh, pool, strict=True, salt_rows=salt_rows).select(F.col("sub_sid").alias("sid"))
    beaten_old = containment_join(pool, fresh, strict=True, salt_rows=salt_rows).select(F.col("sub_sid").alias("sid"))
    dominated = beaten_new.unionByName(beaten_old).distinct()
    return (pool.join(dominated, "sid", "left_anti")
            .select("items", itemset_text("items").alias("itemset"), "n"))


def layers(rows: DataFrame, items: str = "items") -> DataFrame:
    """Peel distinct sets into layers: ``(items, layer)``.

    A set's layer is 1 plus the length of the longest chain of strict
    supersets above it.  Every round takes off the sets that no other one
    left contains, so a set's layer is 1 plus the rounds that it outlasts.
    There are as many rounds as the longest chain has sets, and none of them
    lists pairs: those grow much faster than the sets.
    """
    sets = left = set_table(rows, items)
    outlasted = left.select("sid").limit(0)
    while not left.isEmpty():
        left = stable(left.join(dominated_sids(left), "sid", "left_semi"))
        outlasted = outlasted.union(left.select("sid"))
    rounds = outlasted.groupBy("sid").agg(F.count(F.lit(1)).alias("rounds"))
    return (sets.join(rounds, "sid", "left")
            .select("items", (F.coalesce("rounds", F.lit(0)) + 1).cast("int").alias("layer")))


def components(set_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by smallest-label propagation.

    ``set_ids`` holds ``(node, label)`` with each node's starting label (the
    smallest row id holding the set); ``edges`` holds ``(a, b)`` node pairs.
    Every round each node takes the smallest label among itself and its
    neighbours; it stops when no label changes.  Returns ``(node, label)``.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stable(both)
    lab = stable(set_ids.select("node", "label"))
    while True:
        nb = (both.join(lab.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b")
              .groupBy("a").agg(F.min("nl").alias("nl")))
        nxt = stable(lab.join(nb, lab["node"] == nb["a"], "left")
                     .select("node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")))
        changed = nxt.join(lab.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        lab = nxt
        if changed.isEmpty():
            break
    return lab
