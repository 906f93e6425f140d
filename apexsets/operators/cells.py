"""Which sets lie inside which others, when the items are few and the sets many.

Looking a set up under one of its items finds all sets that hold this item, and with a
few thousand items that is a list of many thousand sets for each look-up.  Such lists must not
travel.  So the sets meet in *cells*, and a task compares bits:

* the items are dealt over a fixed number of cells, from rare to common ones;
* a set is looked up in the cell of its rarest item only, and can be found in the cells
  of all its items, where it comes with those items that this cell or a later one holds;
* a cell of many sets is split into parts, and the sets that look something up go to each part.

What travels grows with the sets and not with the pairs that share an item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 4
#: Buckets of items that are counted to tell rare from common ones.
BUCKETS = 1 << 16
#: Items of the sets that a task holds while others are looked up.
HELD_ITEMS = 12_000_000
#: Items of the sets that are looked up together.
ASKED_ITEMS = 4_000_000
#: Sets of more items than that count as large.
LARGE_SET = 32
#: Bytes of the table of large sets.
LARGE_BYTES = 1 << 27
#: Truth values that a task holds at a time, as bytes.
TABLE_BYTES = 1 << 25


def _tails(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places from each start up to its end, one after another, and their numbers."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths), lengths


def _places(bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of some rows stand, and how many each row has."""
    return _tails(bounds[rows], bounds[rows + 1])


def _bounds(lists: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(np.int64)


def _runs(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """The rows, cut where the key changes."""
    return np.split(rows, np.flatnonzero(np.diff(keys)) + 1) if len(rows) else []


def _bit_table(items: int, sets: int, item: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One row of bits for each item: which sets hold it."""
    step = max(8, TABLE_BYTES // max(1, items) // 8 * 8)
    parts = []
    for lo in range(0, sets, step):
        some = slice(0, len(item)) if sets <= step else slice(*np.searchsorted(owner, (lo, lo + step)))
        holds = np.zeros((items, min(step, sets - lo)), bool)
        holds[item[some], owner[some] - lo] = True
        parts.append(np.packbits(holds, axis=1))
    return np.concatenate(parts, axis=1) if parts else np.zeros((items, 0), np.uint8)


class HeldSets:
    """Sets of one cell by item, the largest first."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).sort_by([("n", "descending")]).combine_chunks()
        lists = table["items"].combine_chunks()
        self.sid, self.n = table["sid"].to_numpy(), table["n"].to_numpy()
        found = pc.dictionary_encode(lists.flatten())
        groups = pc.dictionary_encode(table["group"].combine_chunks())
        self.items, self.groups = found.dictionary, groups.dictionary
        self.codes, self.bounds = self._with_group(found.indices, groups.indices, _bounds(lists))
        count = np.bincount(self.codes, minlength=len(self.items) + len(self.groups))
        self.count, self.starts = count, np.append(0, np.cumsum(count))
        owner = np.repeat(np.arange(len(self.n), dtype=np.int32), np.diff(self.bounds))
        self.holders = owner[np.argsort(self.codes, kind="stable")]
        self.column = np.full(len(count), -1, np.int32)
        # A set of many items would be read again for each of them, so the largest sets have one table for all items.
        self.large = min(int((self.n > LARGE_SET).sum()), 8 * LARGE_BYTES // len(count))
        at = self.bounds[self.large]
        self.large_bits = _bit_table(len(count), self.large, self.codes[:at], owner[:at])

    def _with_group(self, items: pa.Array, groups: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the items, with a set's group as one more item; -1 for what no held set has."""
        items = items.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int32)
        groups = groups.fill_null(-1 - len(self.items)).to_numpy(zero_copy_only=False).astype(np.int32) + len(self.items)
        return np.insert(items, bounds[1:], groups), bounds + np.arange(len(bounds))

    def inside(self, asked: list[pa.RecordBatch], strict: bool, first: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (inner sid, outer sid) for the sets of `asked`; with `first`, one pair at most for each."""
        table = pa.Table.from_batches(asked).combine_chunks()
        lists, sid = table["items"].combine_chunks(), table["sid"].to_numpy()
        codes, bounds = self._with_group(pc.index_in(lists.flatten(), value_set=self.items),
                                         pc.index_in(table["group"].combine_chunks(), value_set=self.groups), _bounds(lists))
        known = np.minimum.reduceat(codes, bounds[:-1]) >= 0
        probe = np.minimum.reduceat(self.count[codes] << 32 | codes.astype(np.int64) & 0xFFFFFFFF, bounds[:-1]) & 0xFFFFFFFF
        sizes = np.diff(bounds)
        open_sets = np.flatnonzero(known)
        open_sets = open_sets[np.lexsort((probe[open_sets], sizes[open_sets]))]
        if self.large and len(open_sets):
            left = []
            for rows in _runs(open_sets, sizes[open_sets]):
                wanted = codes[bounds[rows][:, None] + np.arange(sizes[rows[0]])]
                inner, outer = self._holding(self.large_bits, wanted, np.arange(self.large), strict, first)
                yield sid[rows[inner]], self.sid[outer]
                left.append(np.delete(rows, inner) if first else rows)
            open_sets = np.concatenate(left)
        open_sets = open_sets[np.lexsort((sizes[open_sets], probe[open_sets]))]
        for rows in _runs(open_sets, probe[open_sets]):
            holders = self.holders[self.starts[probe[rows[0]]]:self.starts[probe[rows[0]] + 1]]
            holders = holders[np.searchsorted(holders, self.large):]
            used = np.unique(codes[_places(bounds, rows)[0]])
            self.column[used] = np.arange(len(used), dtype=np.int32)
            step = max(64, min(1 << 14, TABLE_BYTES // len(used)))
            same_size = [(self.column[codes[bounds[r][:, None] + np.arange(sizes[r[0]])]], r) for r in _runs(rows, sizes[rows])]
            for lo in range(0, len(holders), step):
                part = holders[lo:lo + step]
                at, lengths = _places(self.bounds, part)
                column = self.column[self.codes[at]]
                kept = column >= 0
                bits = _bit_table(len(used), len(part), column[kept], np.repeat(np.arange(len(part)), lengths)[kept])
                for place, (wanted, who) in enumerate(same_size):
                    inner, outer = self._holding(bits, wanted, part, strict, first)
                    if len(inner):
                        yield sid[who[inner]], self.sid[part[outer]]
                        if first:
                            same_size[place] = np.delete(wanted, inner, axis=0), np.delete(who, inner)
            self.column[used] = -1

    def _holding(self, bits: np.ndarray, wanted: np.ndarray, part: np.ndarray, strict: bool, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which sets of `part` hold all the items `wanted`, one row for each set that is looked up."""
        # A set's group counts as an item, so its own size is one less.
        larger = int(np.searchsorted(-self.n[part], 1 - wanted.shape[1] - strict, side="right"))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for lo in range(0, len(wanted) if larger else 0, 1024):
            some = wanted[lo:lo + 1024]
            hit = bits[some[:, 0], :(larger + 7) // 8]
            for k in range(1, some.shape[1]):
                hit &= bits[some[:, k], :(larger + 7) // 8]
                if k % 8 == 7 and not hit.any():
                    break
            # Bits past the last larger set belong to sets that are too small.
            hit[:, -1] &= 0xFF << (-larger % 8) & 0xFF
            rows = np.flatnonzero(hit.any(axis=1))
            holds = np.unpackbits(hit[rows], axis=1, count=larger)
            inner, outer = (np.arange(len(rows)), holds.argmax(axis=1)) if first else np.nonzero(holds)
            found.append((rows[inner] + lo, outer))
        return tuple(np.concatenate(side) for side in zip(*found))


def _pairs(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Pairs in batches of a fair size."""
    waiting, rows = [], 0
    for pair in found:
        waiting.append(pair)
        rows += len(pair[0])
        if rows > 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*waiting)], ["sub_sid", "super_sid"])
            waiting, rows = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*waiting)], ["sub_sid", "super_sid"])


def _meet(strict: bool, first: bool):
    """Compare the sets of each cell; rows come by cell, and in each the held sets first."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cell, held, index, asked, items = None, [], None, [], 0
        for batch in batches:
            key = batch.column("cell").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi == lo:
                    continue
                part = batch.slice(lo, hi - lo)
                if key[lo] // 2 != cell:
                    if asked:
                        yield from index.inside(asked, strict, first)
                    cell, held, index, asked, items = key[lo] // 2, [], None, [], 0
                if key[lo] % 2 == 0:
                    held.append(part)
                elif held or index:
                    index, held = index or HeldSets(held), []
                    asked.append(part)
                    items += len(part.column("items").flatten())
                    if items > ASKED_ITEMS:
                        yield from index.inside(asked, strict, first)
                        asked, items = [], 0
        if asked:
            yield from index.inside(asked, strict, first)
    return lambda batches: _pairs(found(batches))


def _deal(cell_of: np.ndarray, parts: np.ndarray, asks: bool):
    """Send each set to its cells: to be looked up there, or to be found."""
    offsets = np.append(0, np.cumsum(parts))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column("items")
            bounds, cells = _bounds(lists), cell_of[batch.column("buckets").flatten().to_numpy()]
            if asks:
                first = np.minimum.reduceat(cells, bounds[:-1])
                rows = np.repeat(np.arange(len(batch)), parts[first])
                turn = np.arange(len(rows)) - np.repeat(np.cumsum(parts[first]) - parts[first], parts[first])
                cell, items = offsets[first[rows]] + turn, lists.take(pa.array(rows))
            else:
                owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
                order = np.lexsort((cells, owner))
                cells = cells[order]
                starts = np.flatnonzero(np.append(True, (np.diff(cells) != 0) | (np.diff(owner) != 0)))
                rows = owner[starts]
                sid = batch.column("sid").to_numpy()[rows]
                cell = offsets[cells[starts]] + (sid ^ sid >> 33) % parts[cells[starts]]
                at, lengths = _tails(starts, bounds[rows + 1])
                items = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), lists.flatten().take(pa.array(order[at])))
            pick = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int64()), pa.array(np.full(len(rows), asks)), batch.column("sid").take(pick),
                 batch.column("n").take(pick), batch.column("group").take(pick), items], ["cell", "asks", "sid", "n", "group", "items"])
    return dealt


def pairs_in_cells(left: DataFrame, right: DataFrame, by: Sequence[str] = (), strict: bool = True,
                   first: bool = False, part_sets: int = 1_000_000) -> DataFrame:
    """Pairs ``(sub_sid, super_sid)`` of a left set inside a right set of the same group.

    Both sides have the columns ``sid, n, items`` and those of ``by``.  With
    ``first``, a left set comes with one right set, or a few, that show that it lies inside another.
    ``part_sets`` is about the number of right sets that a task holds at a time.
    """
    group = F.to_json(F.struct(*by)) if by else F.lit("")
    bucket = lambda item: F.pmod(F.xxhash64(item), F.lit(BUCKETS)).cast("int")
    expected = F.lit(CELLS) * (1 - F.pow(F.lit(1 - 1 / CELLS), F.col("n")))
    counts = right.select(F.explode("items").alias("item")).groupBy(bucket(F.col("item")).alias("bucket")).agg(F.count("*").alias("rows")).toPandas()
    sets, items = right.agg(F.sum(expected), F.sum(expected * F.col("n"))).first()
    rows = np.zeros(BUCKETS, np.int64)
    rows[counts["bucket"]] = counts["rows"]
    order = np.argsort(rows, kind="stable")
    cell_of = np.zeros(BUCKETS, np.int64)
    cell_of[order] = np.minimum((np.cumsum(rows[order]) - rows[order]) * CELLS // max(1, rows.sum()), CELLS - 1)
    share = 1 - np.arange(CELLS) / CELLS
    parts = np.ceil(np.maximum((sets or 0) / CELLS / part_sets, (items or 0) / CELLS * share / HELD_ITEMS)).astype(np.int64).clip(1)

    def dealt(side: DataFrame, asks: bool) -> DataFrame:
        kind = side.schema["items"].dataType.simpleString()
        return (side.select("sid", "n", group.alias("group"), "items", F.transform("items", bucket).alias("buckets"))
                .mapInArrow(_deal(cell_of, parts, asks), f"cell long, asks boolean, sid long, n long, group string, items {kind}"))

    return (dealt(right, False).union(dealt(left, True)).repartition("cell").sortWithinPartitions("cell", "asks")
            .mapInArrow(_meet(strict, first), "sub_sid long, super_sid long"))


def outside_neighbours(sets: DataFrame, by: Sequence[str] = (), least: int = 50) -> DataFrame:
    """Sets that lie strictly inside no other set of the same partition and group.

    Nothing is shuffled for it.  Partitions of fewer than ``least`` sets stay as they are.
    """
    def left(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = [inner for inner, _ in HeldSets(waiting).inside(waiting, True, True)]
        inside = np.concatenate([np.zeros(0, np.int64), *inside])
        for batch in waiting:
            yield batch.filter(pa.array(~np.isin(batch.column("sid").to_numpy(), inside))).select(names)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, items = [], 0
        for batch in batches:
            waiting.append(batch)
            items += len(batch.column("items").flatten())
            if items > ASKED_ITEMS:
                yield from left(waiting)
                waiting, items = [], 0
        yield from left(waiting) if sum(map(len, waiting)) >= max(1, least) else (b.select(names) for b in waiting)

    names = sets.columns
    group = F.to_json(F.struct(*by)) if by else F.lit("")
    return sets.withColumn("group", group).mapInArrow(found, sets.schema)
