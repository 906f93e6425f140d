"""A small choice of sets that together hold every item.

The greedy rule takes the set with the most items not yet covered, again and
again.  One Spark job per choice would be far too slow, and the sets cannot all
go to one task.  So each round counts every set's uncovered items in a
distributed aggregate and sends only the leading sets to one task.  That task
goes on choosing for as long as no set outside its batch can come first: counts
only fall as items get covered, so a count from the start of the round bounds
what a set outside can still offer.  The result equals the plain greedy choice.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stable

#: Sets that one task holds at a time, each with its uncovered items.
BATCH_SETS = 4000


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Greedy choices among the rows (sid, gain, items) of one batch.

    The row without items stands for the first set outside the batch.
    """
    rows = [row for batch in batches for row in batch[["sid", "gain", "items"]].itertuples(index=False)]
    limit = min(((-r.gain, r.sid) for r in rows if r.items is None), default=(0, 0))
    queue = [(-r.gain, r.sid, r.items) for r in rows if r.items is not None]
    heapq.heapify(queue)
    covered, chosen = set(), []
    while queue and queue[0][:2] < limit:
        _, sid, items = heapq.heappop(queue)
        left = [item for item in items if item not in covered]
        if len(left) == len(items):
            covered.update(left)
            chosen.append((len(chosen) + 1, sid, len(left), left))
        elif left:
            heapq.heappush(queue, (-len(left), sid, left))
    yield pd.DataFrame(chosen, columns=["place", "sid", "new_items", "covers"])


def greedy_cover(sets: DataFrame, items: str = "items", batch_sets: int = BATCH_SETS) -> DataFrame:
    """Sets that together hold every item: ``(step, items, new_items)``.

    Step k is the set that holds the most items which steps before it lack;
    ties go to the set that comes first in element-wise order.  ``new_items``
    counts those items.  Repeated, null and empty sets change nothing.
    """
    distinct = sets.select(F.col(items).alias("items")).where(F.size("items") > 0).distinct()
    # Ids rise in the order of the sets, so they also settle ties.
    ordered = stable(distinct.orderBy("items").withColumn("sid", F.monotonically_increasing_id()))
    open_items = stable(ordered.select("sid", F.explode("items").alias("item")))
    kind = open_items.schema["item"].dataType.simpleString()
    steps, done = None, 0
    while not open_items.isEmpty():
        first = stable(open_items.groupBy("sid").agg(F.count("*").alias("gain"))
                       .orderBy(F.desc("gain"), "sid").limit(batch_sets + 1))
        outside = first.orderBy("gain", F.desc("sid")).limit(1) if first.count() > batch_sets else first.limit(0)
        outside = outside.withColumn("items", F.lit(None).cast(f"array<{kind}>"))
        inside = (open_items.join(first.join(outside, "sid", "left_anti"), "sid")
                  .groupBy("sid", "gain").agg(F.collect_list("item").alias("items")))
        chosen = stable(inside.unionByName(outside).repartition(1)
                        .mapInPandas(_choose, f"place int, sid long, new_items long, covers array<{kind}>"))
        round_steps = chosen.select((F.col("place") + done).alias("step"), "sid", "new_items")
        steps = round_steps if steps is None else steps.union(round_steps)
        done += chosen.count()
        open_items = stable(open_items.join(chosen.select(F.explode("covers").alias("item")), "item", "left_anti"))
    if steps is None:
        steps = ordered.select(F.lit(0).alias("step"), "sid", F.lit(0).cast("long").alias("new_items"))
    return steps.join(ordered, "sid").select("step", "items", "new_items")
