"""Near-duplicate texts by b-bit MinHash over word shingles.

1. Texts with equal shingle sets form one class; only the class with its
   smallest id goes on.
2. Each set gets 256 minima.  Groups of four of the first 128 are band keys; the
   low four bits of every minimum are packed into a 128-byte sketch, in bit planes.
3. Sets that share a band key are candidates.  Counting equal sketch positions
   and correcting for chance collisions estimates their similarity.
4. Candidates are confirmed on their full shingle sets.  They meet in small cells,
   so that a text with many candidates is sent once a cell, not once a pair.

Sets of similarity 0.75 share no band key with probability 0.000005.  Large
groups of near copies never expand into all pairs: every member is first held
against the most central member of its band group.  Texts with candidates that this
leaves apart then meet in cells, where a task compares them and returns no more links
than it takes to join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apexsets.llm.graph import connected_components
from apexsets.llm.tables import stored
from apexsets.llm.words import NON_SPACE, mix, shingle_sets, words_of
from apexsets.session import stable

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MINIMA = 256
#: The minima that band keys are made of.
BANDED_MINIMA = 128
BAND_ROWS = 4
KEPT_BITS = 4
PLANE_WORDS = MINIMA // 64
#: How many standard deviations a sketch may underestimate a pair that is still confirmed.
DEVIATIONS = 5
#: Members of one band group that a task compares with the group at a time.
GROUP_SLICE = 1000
#: Texts of one part of a band group; a task holds two parts at a time.
PART_TEXTS = 256

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima_of(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The 256 minima of each non-empty set, as 32-bit numbers."""
    out = np.empty((len(bounds) - 1, MINIMA), np.uint32)
    for k, factor in enumerate(_MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(shingles * factor >> np.uint64(32), bounds[:-1])
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(minima), BANDED_MINIMA // BAND_ROWS), np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys + minima[:, row:BANDED_MINIMA:BAND_ROWS] + np.uint64(1))
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


def sketches(minima: np.ndarray) -> np.ndarray:
    """The kept low bits, one plane of 256 bits per bit, as 64-bit words."""
    planes = [np.packbits(minima >> bit & 1, axis=1) for bit in range(KEPT_BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), NON_SPACE):
            shingles, bounds = shingle_sets(words, SHINGLE_WORDS)
            sizes = np.diff(bounds)
            full = sizes > 0
            starts = np.append(bounds[:-1][full], bounds[-1])
            set_keys = np.zeros((2, len(sizes)), np.uint64)
            bands = np.zeros((len(sizes), BANDED_MINIMA // BAND_ROWS), np.int64)
            sketch = np.zeros((len(sizes), KEPT_BITS * PLANE_WORDS), np.int64)
            if full.any():
                for k in range(2):
                    set_keys[k, full] = np.add.reduceat(mix(shingles + np.uint64(k << 50)), starts[:-1])
                minima = minima_of(shingles, starts)
                bands[full], sketch[full] = band_keys(minima), sketches(minima)
            offsets = lambda table: np.arange(len(sizes) + 1, dtype=np.int32) * table.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(words.lo, len(sizes)), pa.array(sizes),
                 *(pa.array(k.view(np.int64)) for k in set_keys),
                 *(pa.ListArray.from_arrays(offsets(t), t.ravel()) for t in (bands, sketch))],
                ["id", "n_shingles", "set_key_1", "set_key_2", "bands", "sketch"])


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per text: set size, a 128-bit key of the set, band keys and sketch."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_signatures, f"id {kind}, n_shingles long, set_key_1 long, set_key_2 long, "
                                        "bands array<long>, sketch array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their sketches, corrected for chance collisions."""
    differ = [reduce(Column.bitwiseOR, [a[p * PLANE_WORDS + w].bitwiseXOR(b[p * PLANE_WORDS + w]) for p in range(KEPT_BITS)])
              for w in range(PLANE_WORDS)]
    equal = 1 - sum(F.bit_count(d) for d in differ) / MINIMA
    chance = 2.0 ** -KEPT_BITS
    return (equal - chance) / (1 - chance)


def similar_sets(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted shingle sets reach the similarity."""
    if not len(x) or not len(y):
        return False
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    common = int((y[at] == x).sum())
    return 100 * common >= SIMILARITY_PERCENT * (len(x) + len(y) - common)


def _similar_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare texts with their partners; rows come by cell, and in each the held texts first."""
    current, held = None, {}
    for batch in batches:
        cells, ids, partners = (batch.column(c).to_pylist() for c in ("cell", "id", "partners"))
        found = []
        for words in words_of(batch.column("text"), NON_SPACE):
            shingles, bounds = shingle_sets(words, SHINGLE_WORDS)
            for row, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), words.lo):
                if cells[row] != current:
                    current, held = cells[row], {}
                if partners[row] is None:
                    held[ids[row]] = shingles[lo:hi].copy()
                else:
                    found += ((ids[row], b) for b in partners[row] if similar_sets(shingles[lo:hi], held[b]))
        kind = batch.schema.field("id").type
        yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], kind) for k in range(2)], ["a", "b"])


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity.

    `pairs` has the columns (a, b, cell), `texts` one row (id, text) for each
    id.  A task holds all texts b of one cell at a time, so their number must be
    bounded; the texts a pass by one after another.
    """
    passing = pairs.groupBy("cell", F.col("a").alias("id")).agg(F.collect_list("b").alias("partners"))
    held = pairs.select("cell", F.col("b").alias("id"), F.lit(None).cast(passing.schema["partners"].dataType).alias("partners")).distinct()
    kind = texts.schema["id"].dataType.simpleString()
    return (passing.union(held).join(texts, "id").select("cell", "id", "partners", "text")
            .repartition("cell").sortWithinPartitions("cell", F.col("partners").isNotNull())
            .mapInArrow(_similar_in_cells, f"a {kind}, b {kind}"))


def joining_links(groups: list, sets: list[np.ndarray]) -> list[tuple]:
    """Links between groups of texts that hold similar sets, no more than it takes to join them.

    Each text comes with the name of its group and its sorted shingle set.
    """
    names = list(dict.fromkeys(groups))
    number = {name: i for i, name in enumerate(names)}
    group = np.array([number[name] for name in groups])
    sizes = np.array([len(x) for x in sets])
    bounds = np.append(0, np.cumsum(sizes))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    starts = np.cumsum(counts) - counts
    links, main = [], np.bincount(group).argmax()
    for row in np.flatnonzero(group != main):
        if group[row] == main:  # joined by now, and whatever is still apart looks for itself
            continue
        own = codes[bounds[row] : bounds[row + 1]]
        ends = np.cumsum(counts[own])
        at = np.arange(ends[-1]) + np.repeat(starts[own] - ends + counts[own], counts[own])
        common = np.bincount(holders[at], minlength=len(sets))
        similar = np.unique(group[100 * common >= SIMILARITY_PERCENT * (sizes[row] + sizes - common)])
        links += [(names[group[row]], names[other]) for other in similar if other != group[row]]
        group[np.isin(group, similar)] = main if main in similar else group[row]
    return links


def _joined_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the groups of each cell; rows come by cell."""
    kind = None

    def rows() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("component_id").type
            cells, components = batch.column("cell").to_pylist(), batch.column("component_id").to_pylist()
            for words in words_of(batch.column("text"), NON_SPACE):
                shingles, bounds = shingle_sets(words, SHINGLE_WORDS)
                for row, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), words.lo):
                    yield cells[row], components[row], shingles[lo:hi].copy()

    for _, cell in groupby(rows(), itemgetter(0)):
        _, groups, sets = zip(*cell)
        if links := joining_links(groups, sets):
            yield pa.RecordBatch.from_arrays([pa.array(side, kind) for side in zip(*links)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts by chains of near-duplicate links: (id_col, n_shingles, component_id, kept).

    One row per row of `docs`.  component_id is the smallest id that links
    reach; kept marks the row that carries it.  Null and empty texts, and texts
    of white space, have no shingles and stay alone.  Rows that repeat an id
    get equal results.  Other columns of `docs` are not read.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_key_1", "set_key_2")
               .agg(F.min("id").alias("representative"), F.first("n_shingles").alias("n"),
                    F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    classes = stored(classes, "shingle-classes")
    links = _links(classes, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    component = connected_components(links)
    grouped = (classes.select("set_key_1", "set_key_2", "representative")
               .join(component.withColumnRenamed("id", "representative"), "representative", "left")
               .select("set_key_1", "set_key_2", F.coalesce("component_id", "representative").alias("component_id")))
    alone = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (signed.where("n_shingles > 0").join(grouped, ["set_key_1", "set_key_2"])
            .select("id", "n_shingles", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def _links(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that join all classes which chains of links join."""
    keyed = classes.select(F.explode("bands").alias("key"), F.col("representative").alias("id"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = stable(keyed.join(shared, "key"))
    central = members.groupBy("id").agg(F.sum("members").alias("centrality"))
    sets = stable(classes.withColumnRenamed("representative", "id").join(central, "id"))
    texts = stored(texts.join(central.select("id"), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    estimate = estimated_similarity(F.col("sketch_a"), F.col("sketch_b"))
    chance = 2.0 ** -KEPT_BITS
    hit = SIMILARITY_PERCENT / 100 * (1 - chance) + chance
    doubt = DEVIATIONS * (hit * (1 - hit) / MINIMA) ** 0.5 / (1 - chance)
    least = SIMILARITY_PERCENT / 100 - doubt

    side = lambda x: sets.select(*(F.col(c).alias(f"{c}_{x}" if c != "id" else x) for c in ("id", "sketch", "centrality")))
    leaders = (members.join(central, "id").groupBy("key")
               .agg(F.max(F.struct("centrality", "id")).alias("top")).select("key", F.col("top.id").alias("b")))
    stars = (members.join(leaders, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()
             .join(side("a"), "a").join(side("b"), "b").where(estimate >= least))
    stars = stars.groupBy("a").agg(F.max_by(F.struct("b", "centrality_b"), estimate).alias("best")).select("a", "best.*")
    links = similar_pairs(stable(stars.select("a", "b", F.xxhash64("b", _part("a", F.col("centrality_b"), GROUP_SLICE)).alias("cell"))), texts)
    found = connected_components(links)
    return found.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(_links_apart(members, sets, found, texts, least))


def _part(id_col: str, rows: Column, most: int) -> Column:
    """A part of a group, so that a part holds about `most` of the group's rows."""
    return F.pmod(F.xxhash64(id_col), F.ceil(rows / most))


def _links_apart(members: DataFrame, sets: DataFrame, found: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between the components `found` whose texts share a band group and are similar."""
    placed = members.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    split = placed.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low != high").select("key")
    # Sketches only travel to groups that still hold more than one component.
    placed = stable(placed.join(split, "key").join(sets.select("id", "n", "sketch", "bands"), "id"))
    slices = F.ceil(F.col("members") / GROUP_SLICE).cast("int")
    side = lambda x, where: placed.select(*(F.col(c).alias(f"{c}_{x}") for c in ("key", "id", "component_id", "n", "sketch", "bands")), where.alias(f"slice_{x}"))
    # A text goes on in a group if it has a candidate there, and none of the groups before holds both.
    waiting = side("a", F.explode(F.sequence(F.lit(0), slices - 1))).join(
        side("b", F.pmod(F.xxhash64("id"), slices).cast("int")),
        (F.col("key_a") == F.col("key_b")) & (F.col("slice_a") == F.col("slice_b"))
        & (F.col("component_id_a") != F.col("component_id_b"))
        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY_PERCENT)
        & (estimated_similarity(F.col("sketch_a"), F.col("sketch_b")) >= least)
        & (F.array_intersect("bands_a", "bands_b")[0] == F.col("key_a")), "left_semi")
    waiting = waiting.select(F.col("key_a").alias("key"), F.col("id_a").alias("id"), F.col("component_id_a").alias("component_id")).distinct()
    # Any two parts of a group meet in one cell.
    parts = F.ceil(F.count("*").over(Window.partitionBy("key")) / PART_TEXTS).cast("int")
    waiting = waiting.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.greatest(F.col("parts"), F.lit(2)) - 1), lambda other: other != F.col("part"))
    cells = (waiting.withColumn("other", F.explode(others))
             .select("id", "component_id", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))
    kind = texts.schema["id"].dataType.simpleString()
    return (cells.join(texts, "id").select("cell", "component_id", "text").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_joined_in_cells, f"a {kind}, b {kind}"))
