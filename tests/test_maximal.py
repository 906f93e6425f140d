"""Maximal sets and containment joins against brute force, on small made-up families."""

import random

import pytest
from apexsets.functions.itemsets import canonical_items
from apexsets.operators.containment import containment_join, covered_sids, dominated_sids, set_table
from apexsets.operators.maximal import maximal_sets, strict_superset_pairs
from apexsets.plans import baskets
from apexsets.plans.landing import verify_published_result
from brute import maximal, strict_pairs

SMALL_CASES = {
    "basic": (["1 2 3 5", "1 4 5", "2 5", "2 3 5", "4 5"], ["1 2 3 5", "1 4 5"]),
    "other reading": (["1 2 3 5", "1 4 5", "2 5", "2 3 5", "3 4"], ["1 2 3 5", "1 4 5", "3 4"]),
    "equal-size tie": (["1 3 4", "2 3 4", "4"], ["1 3 4", "2 3 4"]),
    "shared tail": (["1 3 6 7 8 9", "2 3 7 8 9"], ["1 3 6 7 8 9", "2 3 7 8 9"]),
    "tied subsets": (["1 9", "2 9", "1 2 9"], ["1 2 9"]),
    "split duplicate": (["1 2", "1 2"], ["1 2"]),
    "hash collision": (["7622 11069 18915", "13935 14167", "1 13935 14167"], ["7622 11069 18915", "1 13935 14167"]),
    "numeric order": (["2 10", "10 2 2", "10", "-3 7"], ["2 10", "-3 7"]),
    "no containment": (["1 2", "2 3", "1 3"], ["1 2", "2 3", "1 3"]),
    "universal item": (["0", "0 1", "0 2", "0 1 3"], ["0 2", "0 1 3"]),
}


def _frame(spark, lines, group=None):
    rows = [(i, group, [int(x) for x in l.split()]) for i, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "id long, g string, raw array<bigint>")
    return df.select("id", "g", canonical_items("raw").alias("items"))


@pytest.mark.parametrize("name", sorted(SMALL_CASES))
def test_small_cases(spark, name):
    lines, expected = SMALL_CASES[name]
    got = {r.itemset for r in maximal_sets(_frame(spark, lines)).collect()}
    assert got == set(expected)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_row_order_and_partitioning_do_not_matter(spark, order):
    lines = ["1 9", "2 9", "1 2 9", "1 2", "1 2", "9"]
    random.Random(order).shuffle(lines)
    df = _frame(spark, lines).repartition(order + 1)
    assert {r.itemset for r in maximal_sets(df).collect()} == {"1 2 9"}


def _random_family(seed, n_sets, universe, max_len, hot=None):
    rng = random.Random(seed)
    fam = []
    for _ in range(n_sets):
        k = rng.randint(1, max_len)
        s = set(rng.sample(range(universe), min(k, universe)))
        if hot is not None and rng.random() < 0.5:
            s.add(hot)
        fam.append(sorted(s))
    # subsets of earlier sets, and exact repeats
    for _ in range(n_sets // 2):
        base = rng.choice(fam)
        fam.append(sorted(rng.sample(base, rng.randint(1, len(base)))))
    fam.extend(rng.sample(fam, n_sets // 5))
    return fam


@pytest.mark.parametrize("seed,salt_rows,witnesses", [(1, 20000, True), (2, 3, True), (3, 2, False), (4, 5, True),
                                                     (7, 1, True), (8, 20000, False)])
def test_random_families_against_brute_force(spark, seed, salt_rows, witnesses):
    fam = _random_family(seed, 120, 14, 7, hot=0)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(fam)], "id long, items array<bigint>")
    sets = set_table(df)
    dom = dominated_sids(sets, salt_rows=salt_rows, witnesses=witnesses, witness_min_support=1)
    got = {frozenset(r.items) for r in sets.join(dom, "sid", "left_anti").collect()}
    assert got == maximal(fam)


@pytest.mark.parametrize("seed,salt_rows", [(5, 20000), (6, 2)])
def test_containment_pairs_against_brute_force(spark, seed, salt_rows):
    fam = _random_family(seed, 80, 10, 6, hot=3)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(fam)], "id long, items array<bigint>")
    got = {(frozenset(r.sub_items), frozenset(r.super_items)) for r in strict_superset_pairs(df, salt_rows=salt_rows).collect()}
    assert got == strict_pairs(fam)


def test_non_strict_join_pairs_equal_sets(spark):
    left = spark.createDataFrame([(1, [1, 2]), (2, [5])], "k long, items array<bigint>")
    right = spark.createDataFrame([(10, [1, 2]), (11, [1, 2, 3]), (12, [4])], "k long, items array<bigint>")
    pairs = containment_join(set_table(left, key="k"), set_table(right, key="k"), strict=False)
    assert {(r.sub_sid, r.super_sid) for r in pairs.collect()} == {(1, 10), (1, 11)}


def test_groups_with_null_key(spark):
    rows = [(1, "web", [1, 2]), (2, "web", [1]), (3, None, [1]), (4, None, [2]), (5, "app", [1])]
    df = spark.createDataFrame(rows, "id long, g string, items array<bigint>")
    got = {(r.g, r.itemset) for r in maximal_sets(df, "items", ["g"]).collect()}
    assert got == {("web", "1 2"), (None, "1"), (None, "2"), ("app", "1")}


def test_string_items(spark):
    rows = [(1, ["a", "b"]), (2, ["a"]), (3, ["B"]), (4, ["a", "b", "é"]), (5, ["b"])]
    df = spark.createDataFrame(rows, "id long, items array<string>")
    got = {tuple(r.items) for r in maximal_sets(df).collect()}
    assert got == {("a", "b", "é"), ("B",)}


def test_idempotent(spark):
    fam = _random_family(9, 60, 9, 5)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(fam)], "id long, items array<bigint>")
    once = maximal_sets(df)
    twice = maximal_sets(once)
    assert {r.itemset for r in once.collect()} == {r.itemset for r in twice.collect()}


def test_plan_has_no_cartesian_or_python(spark):
    fam = _random_family(10, 30, 8, 4)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(fam)], "id long, items array<bigint>")
    plan = maximal_sets(df)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize("seed", [11, 12])
def test_merge_new_sets_against_brute_force(spark, seed):
    from apexsets.operators.maximal import merge_new_sets
    old_fam = _random_family(seed, 60, 10, 5, hot=1)
    new_fam = _random_family(seed + 100, 30, 12, 6, hot=1)
    old = maximal_sets(spark.createDataFrame([(i, s) for i, s in enumerate(old_fam)], "id long, items array<bigint>"))
    new = spark.createDataFrame([(i, s) for i, s in enumerate(new_fam)], "id long, items array<bigint>")
    got = {frozenset(r.items) for r in merge_new_sets(old, new).collect()}
    assert got == maximal(old_fam + new_fam)


def test_covered_sets_are_found_without_all_pairs(spark):
    small = set_table(_frame(spark, ["1 2", "3", "1 2 3", "4", "9 10"]))
    large = set_table(_frame(spark, ["1 2 5", "1 2 6", "1 2 3", "4", "10"]))
    covered = small.join(covered_sids(small, large), "sid").select("items").collect()
    assert sorted(r["items"] for r in covered) == [[1, 2], [1, 2, 3], [3], [4]]


@pytest.mark.parametrize("query", [baskets.maximal_sets_named, baskets.bundle_support, baskets.uncovered_baskets, verify_published_result])
def test_joins_of_many_rows_carry_ids_and_not_whole_sets(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "sub_items" not in plan and "Aggregate [itemset" not in plan
