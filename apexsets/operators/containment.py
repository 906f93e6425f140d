"""Set-containment joins on Spark.

The central question of this library is whether one item set lies inside
another.  A bare ``array`` subset condition plans as a nested-loop join over
all pairs.  Two tables of sets therefore meet in cells of items, where tasks
compare them (:mod:`apexsets.operators.cells`).

A stored index of postings (one row per item of a set) is asked in another way:

* a superset of A holds every item of A, so it is enough to look for
  supersets among the sets that hold **one** chosen item of A, the *probe*;
* the probe is A's rarest item (fewest right-side sets hold it);
* postings carry only fixed-width columns: set id, size and two 64-bit item
  signatures.  Size and signature tests prune candidates without touching arrays;
* the other items of the pairs that pass are looked up in the postings.

Skew: one item may sit in a third of all sets.  Probe items whose support
exceeds ``salt_rows`` are split into ``ceil(support / salt_rows)`` salt
buckets: the posting side is spread over the buckets by set id and each probing
set is replicated to every bucket, so each candidate pair is still produced
exactly once and no task holds a whole hot posting list.

All operators take and return DataFrames; no rows are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.itemsets import signature, signature_subset
from ..session import join_null_safe, stored as stable
from .cells import outside_neighbours, pairs_in_cells

# Postings per (probe item, salt bucket) before a hot item is split further.
DEFAULT_SALT_ROWS = 20000
# Sets that a task holds at a time while others are looked up among them.
DEFAULT_PART_SETS = 1000000


def set_table(df: DataFrame, items: str = "items", by: Sequence[str] = (), key: str | None = None,
              checkpoint: bool = True) -> DataFrame:
    """Prepare sets for containment joins.

    Returns ``(by..., [key,] items, sid, n)``.  Without ``key``
    the distinct non-empty sets per group are taken and ``sid`` is generated;
    with ``key`` (a unique row id such as a bundle id) every row is kept and
    ``sid`` is that key.  Generated ids are pinned by storing the table, so
    that every branch of the plan sees the same ones; without ``checkpoint`` that is
    left to the caller.
    """
    by = list(by)
    cols = by + ([key] if key else []) + [F.col(items).alias("items")]
    t = df.select(*cols).where(F.size("items") > 0)
    if key is None:
        t = t.distinct().withColumn("sid", F.monotonically_increasing_id())
    else:
        t = t.withColumn("sid", F.col(key).cast("bigint"))
    t = t.withColumn("n", F.size("items").cast("bigint"))
    return stable(t) if (checkpoint and key is None) else t


def with_signatures(sets: DataFrame) -> DataFrame:
    """A :func:`set_table` with the two item signatures that a stored index prunes candidates by."""
    return sets.withColumn("sig1", signature("items", 17)).withColumn("sig2", signature("items", 91))


def postings_of(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per item of each set of :func:`with_signatures`, with the columns that prune candidates."""
    return sets.select(*by, "sid", "n", "sig1", "sig2", F.explode("items").alias("item"))


def salt_count(support_col, salt_rows: int):
    """Buckets that an item's postings are dealt over."""
    return F.greatest(F.ceil(support_col / F.lit(salt_rows)), F.lit(1)).cast("int")


def containment_join(left: DataFrame, right: DataFrame | None, by: Sequence[str] = (), strict: bool = True,
                     salt_rows: int | None = None, postings: DataFrame | None = None) -> DataFrame:
    """Pairs ``(by..., sub_sid, super_sid)`` with left set ⊆ right set in the same group.

    ``left`` and ``right`` are outputs of :func:`set_table`.  With
    ``strict=True`` the right set must be strictly larger (``⊊``); otherwise
    equal sets pair too (``⊆``).  A self-join never pairs a set with itself.
    ``postings`` may give the right side as its postings (:func:`postings_of`),
    for instance from a stored index, in place of ``right``; ``left`` then comes :func:`with_signatures`.
    """
    by = list(by)
    if postings is None:
        pairs = pairs_in_cells(left, right, by, strict, part_sets=salt_rows or DEFAULT_PART_SETS)
        pairs = pairs.where("sub_sid != super_sid") if left is right else pairs
        return pairs.join(left.select(*by, F.col("sid").alias("sub_sid")), "sub_sid").select(*by, "sub_sid", "super_sid") if by else pairs
    post, salt_rows = postings, salt_rows or DEFAULT_SALT_ROWS
    support = post.groupBy(*by, "item").agg(F.count(F.lit(1)).alias("support"))

    # Probe item of each left set: its rarest item among the right side's
    # postings.  An item the right side lacks has support 0, and a set probing
    # it has no superset there.
    probe = rarest_items(left, support, by).where(F.col("support") > 0)
    a = (join_null_safe(probe, left.select("sid", "n", "sig1", "sig2", "items"), ["sid"])
         .select(*by, F.col("sid").alias("sub_sid"), "item", F.col("n").alias("a_n"),
                 F.col("sig1").alias("a_sig1"), F.col("sig2").alias("a_sig2"),
                 F.col("items").alias("a_items"),
                 F.explode(F.sequence(F.lit(0), salt_count(F.col("support"), salt_rows) - 1)).alias("salt")))

    # Only hot items need more than one bucket.  They are few, so their table is
    # small beside the postings, which then need not be shuffled by item unsalted.
    hot = support.where(F.col("support") > salt_rows)
    b = (join_null_safe(post, hot, by + ["item"], how="left").withColumn("support", F.coalesce("support", F.lit(1)))
         .select(*by, "item", F.col("sid").alias("super_sid"), F.col("n").alias("b_n"),
                 F.col("sig1").alias("b_sig1"), F.col("sig2").alias("b_sig2"),
                 F.pmod(F.col("sid"), salt_count(F.col("support"), salt_rows).cast("bigint")).cast("int").alias("salt")))

    size_ok = (F.col("b_n") > F.col("a_n")) if strict else (F.col("b_n") >= F.col("a_n"))
    cond = (size_ok
            & signature_subset(F.col("a_sig1"), F.col("b_sig1"))
            & signature_subset(F.col("a_sig2"), F.col("b_sig2")))
    if not strict:
        cond = cond & (F.col("sub_sid") != F.col("super_sid")) if left is right else cond
    cand = (join_null_safe(a, b, by + ["item", "salt"], condition=cond)
            .select(*by, "sub_sid", "super_sid", "a_n", "a_items", "item"))
    return verified_pairs(cand, post, by)


def verified_pairs(cand: DataFrame, postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep candidate pairs whose left items all occur in the right set.

    ``cand`` holds ``(by..., sub_sid, super_sid, a_n, a_items, item)`` where
    ``item`` is a left item already known to be in the right set (the join
    key that produced the pair).  Every other left item is looked up in the
    right side's postings with an equi-join on ``(set id, item)``; a pair
    holds when all of them are found.  The cost per pair is the size of the
    (usually small) left set, never that of the right set, and every step is a
    plain join or aggregate.  Single-item left sets need no lookup.
    """
    by = list(by)
    single = cand.where(F.col("a_n") == 1).select(*by, "sub_sid", "super_sid")
    probes = (cand.where(F.col("a_n") > 1)
              .select(*by, "sub_sid", "super_sid", "a_n",
                      F.explode(F.array_remove("a_items", F.col("item"))).alias("item")))
    right_items = postings.select(F.col("sid").alias("super_sid"), "item")
    found = probes.join(right_items, ["super_sid", "item"], "left_semi")
    multi = (found.groupBy(*by, "sub_sid", "super_sid", "a_n")
             .agg(F.count(F.lit(1)).alias("found"))
             .where(F.col("found") == F.col("a_n") - 1)
             .select(*by, "sub_sid", "super_sid"))
    return single.unionByName(multi)


def rarest_items(sets: DataFrame, support: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each set's rarest item by ``support``: ``(by..., sid, item, support)``."""
    by = list(by)
    own = sets.select(*by, "sid", F.explode("items").alias("item"))
    # Any item of a set is a correct probe; the rarest is the cheapest.  Ties
    # may go either way, which keeps the aggregate a hash aggregate.
    s = F.coalesce(F.col("support"), F.lit(0))
    return (join_null_safe(own, support, by + ["item"], how="left")
            .groupBy(*by, "sid")
            .agg(F.min_by("item", s).alias("item"), F.min(s).alias("support")))


def dominated_sids(sets: DataFrame, by: Sequence[str] = (), salt_rows: int = DEFAULT_PART_SETS,
                   witnesses: bool = True, witness_min_support: int = 50) -> DataFrame:
    """Ids of sets that another set of the same group strictly contains.

    ``witnesses`` and the least sets of its partitions are those of :func:`maximal_set_table`.
    """
    maximal = maximal_set_table(sets, by, salt_rows, witnesses, witness_min_support)
    return sets.select("sid").join(maximal.select("sid"), "sid", "left_anti")


def covered_sids(left: DataFrame, right: DataFrame, salt_rows: int = DEFAULT_PART_SETS, strict: bool = False) -> DataFrame:
    """Ids of left sets that lie inside a right set or, unless ``strict``, equal one, without listing all pairs."""
    return pairs_in_cells(left, right, strict=strict, first=True, part_sets=salt_rows).select(F.col("sub_sid").alias("sid")).distinct()


def maximal_set_table(sets: DataFrame, by: Sequence[str] = (), salt_rows: int = DEFAULT_PART_SETS,
                      witnesses: bool = True, witness_min_support: int = 50) -> DataFrame:
    """Rows of a :func:`set_table` that no set of the same group strictly contains.

    With ``witnesses`` a cheap first pass drops the sets that lie inside
    another one of their partition, if it has ``witness_min_support`` sets or
    more; the others are then stored and compared with each other.  That is exact:
    a dominated set lies inside some maximal set, and no maximal set is ever
    removed by the first pass, so the remaining sets still hold a superset
    of every remaining dominated set.
    """
    rest = stable(outside_neighbours(sets, by, witness_min_support)) if witnesses else sets
    inside = pairs_in_cells(rest, rest, by, first=True, part_sets=salt_rows).select(F.col("sub_sid").alias("sid")).distinct()
    return rest.join(inside, "sid", "left_anti")
