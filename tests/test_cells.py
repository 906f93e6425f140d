"""Containment within cells against brute force, with large sets, parts and groups."""

import random

import pyarrow as pa
import pytest
from apexsets.operators import cells
from apexsets.operators.containment import containment_join, set_table


def _sets(seed, many=400):
    rng = random.Random(seed)
    base = [sorted(rng.sample(range(120), rng.choice([2, 5, 40, 90]))) for _ in range(many // 4)]
    return base + [sorted(rng.sample(s, rng.randint(1, len(s)))) for s in base for _ in range(3)]


@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("large_set,table_bytes", [(32, 1 << 25), (10 ** 6, 1 << 25), (3, 1 << 10)])
def test_one_cell_against_brute_force(monkeypatch, strict, large_set, table_bytes):
    monkeypatch.setattr(cells, "LARGE_SET", large_set)
    monkeypatch.setattr(cells, "TABLE_BYTES", table_bytes)
    sets = _sets(1)
    groups = [str(i % 2) for i in range(len(sets))]
    batch = pa.RecordBatch.from_pydict({"sid": list(range(len(sets))), "n": [len(s) for s in sets], "group": groups, "items": sets})
    held = [frozenset(s) for s in sets]
    expected = {(a, b) for a, x in enumerate(held) for b, y in enumerate(held)
                if groups[a] == groups[b] and (x < y or not strict and x == y)}
    pairs = [(int(a), int(b)) for found in cells.HeldSets([batch]).inside([batch], strict, False) for a, b in zip(*found)]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected
    shown = [(int(a), int(b)) for found in cells.HeldSets([batch]).inside([batch], strict, True) for a, b in zip(*found)]
    assert set(shown) <= expected and sorted(a for a, _ in shown) == sorted({a for a, _ in expected})


def test_sets_that_share_an_item_are_not_joined_row_by_row(spark):
    df = spark.createDataFrame([(s,) for s in _sets(2)], "items array<bigint>")
    sets = set_table(df)
    pairs = containment_join(sets, sets, salt_rows=50)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    rows = {r.sid: frozenset(r["items"]) for r in sets.collect()}
    got = [(r.sub_sid, r.super_sid) for r in pairs.collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a, x in rows.items() for b, y in rows.items() if x < y}
