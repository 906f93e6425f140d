"""The suffix frontier, item covers, layers and groups against plain definitions, on small made-up families."""

import datetime as dt
import random

import pytest
from apexsets.operators.cover import greedy_cover
from apexsets.operators.maximal import maximal_sets


def _family(seed, count=70, items=12, longest=6):
    rng = random.Random(seed)
    sets = [sorted(rng.sample(range(items), rng.randint(1, longest))) for _ in range(count)]
    return sets + [s[:-1] for s in sets[:10] if len(s) > 1] + sets[:5]


def _rows(spark, sets, first_id=0):
    rows = [(i, len(s), s) for i, s in enumerate(sets, first_id)]
    return spark.createDataFrame(rows, "id long, n long, items array<bigint>")


def _undominated(sets, first_id=0):
    """Postings (item, id, suffix, n) that no posting of the same item dominates."""
    posts = [(x, i, frozenset(s[k + 1:]), len(s)) for i, s in enumerate(sets, first_id) for k, x in enumerate(s)]
    beaten = lambda p: any(q[0] == p[0] and (p[2] < q[2] or (p[2] == q[2] and p[3] < q[3])) for q in posts)
    return sorted((x, i, " ".join(map(str, sorted(rest))), n) for x, i, rest, n in posts if not beaten((x, i, rest, n)))


def _greedy(sets):
    left, steps = {x for s in sets for x in s}, []
    while left:
        best = min(sets, key=lambda s: (-len(left & set(s)), s))
        steps.append((len(steps) + 1, tuple(best), len(left & set(best))))
        left -= set(best)
    return steps


@pytest.mark.parametrize("seed,batch_sets", [(3, 4000), (4, 2), (5, 1)])
def test_cover_equals_plain_greedy(spark, seed, batch_sets):
    sets = _family(seed, count=40, items=40, longest=7)
    got = greedy_cover(_rows(spark, sets + [[]]), batch_sets=batch_sets).orderBy("step").collect()
    assert [(r.step, tuple(r["items"]), r.new_items) for r in got] == _greedy(sets)


def test_cover_of_nothing(spark):
    assert greedy_cover(_rows(spark, [[]])).count() == 0


def _feed(spark, folder, sets):
    at = dt.datetime(2026, 9, 1)
    rows = [(i, " ".join(map(str, s)), None, None, at, at) for i, s in enumerate(sets)]
    spark.createDataFrame(rows, "id long, line string, user_id long, channel string, event_ts timestamp, ingest_ts timestamp") \
        .write.parquet(f"{folder}/basket_feed.parquet")
    return str(folder)
