"""Near-duplicate embeddings by randomly rotated binary codes.

A random rotation spreads a unit vector evenly over its dimensions; the signs of
the rotated vector are its binary code.  The stored correction factor, the inner
product of vector and code, makes the code's estimate of any inner product
unbiased and bounds its error.  Only pairs whose bound reaches the threshold are
computed exactly.

Runs of sign bits from several rotations serve as bucket keys, as many as it
takes to miss a pair at the threshold with probability 0.000001.  Buckets are
compared in blocks of bounded size; a block gives counts and one link per
vector, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexsets.llm.graph import connected_components
from apexsets.llm.tables import stored
from apexsets.llm.words import mix

SIMILARITY = 0.98
MISSED = 1e-6
#: Error bounds hold for all but about 1 in 10,000,000 estimates at this many deviations.
DEVIATIONS = 5.3
BLOCK_VECTORS = 1_000
PAIRS_AT_ONCE = 1 << 18


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    basis, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return basis * np.sign(np.diag(upper))


def estimates(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of coded vectors with rotated ones, row by row, and their error bounds."""
    dimensions = codes.shape[1]
    product = np.einsum("ij,ij->i", np.where(codes, 1.0, -1.0), rotated) / math.sqrt(dimensions)
    return product / factors, DEVIATIONS * np.sqrt((1 / factors ** 2 - 1) / max(dimensions - 1, 1))


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    """Unit vectors in double precision."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(rows, -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _keys(bits: int, bands: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for dimensions in np.unique(sizes):
                own = batch.filter(pa.array(sizes == dimensions))
                units = _matrix(own.column("vector"), len(own))
                signs = np.concatenate([units @ rotation(dimensions, seed) > 0 for seed in range(-(-bits * bands // dimensions))], axis=1)[:, : bits * bands]
                keys = (signs.reshape(len(own), bands, bits) << np.arange(bits, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
                group = own.column("label").cast(pa.int64()).to_numpy().astype(np.uint64) * np.uint64(4096) + np.uint64(dimensions)
                keys = mix(mix(keys * np.uint64(64) + np.arange(bands, dtype=np.uint64)) + group[:, None]).view(np.int64)
                bounds = pa.array(np.arange(len(own) + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in ("id", "label", "alike", "vector")), pa.ListArray.from_arrays(bounds, keys.ravel())],
                                                 ["id", "label", "alike", "vector", "keys"])

    return run


def _compare(batch: pa.RecordBatch, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links inside whole blocks, given as rows sorted by block: (id, links, root)."""
    sizes = batch.column("vector").value_lengths().to_numpy()
    for dimensions in np.unique(sizes):
        own = batch.filter(pa.array(sizes == dimensions))
        block, part, label, ids, alike = (own.column(c).to_numpy() for c in ("block", "slice", "label", "id", "alike"))
        across, bucket = own.column("across").to_numpy(zero_copy_only=False), own.column("key").to_numpy()
        keys = own.column("keys").flatten().to_numpy().reshape(len(own), -1)
        band = (keys == bucket[:, None]).argmax(axis=1)
        units = _matrix(own.column("vector"), len(own))
        rotated = units @ rotation(dimensions, 0)
        codes, factors = rotated > 0, np.abs(rotated).sum(axis=1) / math.sqrt(dimensions)
        links, found = np.zeros(len(own), np.int64), []
        first = np.arange(len(own))
        for shift in range(1, len(own)):
            first = first[first + shift < len(own)]
            first = first[block[first] == block[first + shift]]
            if not len(first):
                break
            for lo in range(0, len(first), PAIRS_AT_ONCE):
                a = first[lo : lo + PAIRS_AT_ONCE]
                b = a + shift
                fit = (label[a] == label[b]) & (across[a] == (part[a] != part[b]))
                a, b = a[fit], b[fit]
                guess, error = estimates(codes[a], factors[a], rotated[b])
                near = guess + error >= similarity
                a, b = a[near], b[near]
                near = np.einsum("ij,ij->i", units[a], units[b]) >= similarity
                a, b = a[near], b[near]
                new = (keys[a] == keys[b]).argmax(axis=1) == band[a]  # not yet counted in an earlier band's bucket
                np.add.at(links, a[new], alike[b[new]])
                np.add.at(links, b[new], alike[a[new]])
                found.append(np.stack([a, b]))
        if found and (pairs := np.concatenate(found, axis=1)).size:
            root = ids.copy()
            while True:
                low = np.minimum(root[pairs[0]], root[pairs[1]])
                before = root.copy()
                np.minimum.at(root, pairs[0], low)
                np.minimum.at(root, pairs[1], low)
                if (root == before).all():
                    break
            linked = np.unique(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(root[linked])], ["id", "links", "root"])


def _compare_blocks(similarity: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            blocks = batch.column("block").to_numpy()
            last = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
            yield from _compare(batch.slice(0, last), similarity)
            held = batch.slice(last)
        if held is not None:
            yield from _compare(held, similarity)

    return run


def near_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label whose cosine reaches `similarity`: (id_col, n_links, component_id, kept).

    One row per row of `vectors`, with integer ids and labels.  n_links counts the
    other vectors linked directly, component_id is the smallest id that links
    reach, and kept marks the row that carries it.  Rows with a null label, and
    vectors that are null, empty, all zero or hold a null or non-finite number,
    link with nothing; vectors of different length never link.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & ~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.select("id", "label", usable.alias("usable"), "vector", F.xxhash64("vector").alias("hash_1"), F.xxhash64(F.lit(1), "vector").alias("hash_2"))
    same = ["label", "hash_1", "hash_2"]
    classes = stored(keyed.where("usable").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("alike"), F.first("vector").alias("vector")), "vector-classes")

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = math.ceil(math.log2(largest)) + 3
    together = (1 - math.acos(similarity) / math.pi) ** bits
    bands = math.ceil(math.log(MISSED) / math.log(1 - together))
    coded = stored(classes.select("id", "label", "alike", "vector").mapInArrow(
        _keys(bits, bands), "id long, label long, alike long, vector array<double>, keys array<long>"), "vector-codes")
    buckets = coded.select("id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    slices = F.ceil(F.col("members") / BLOCK_VECTORS).cast("int")
    members = (buckets.join(shared, "key").withColumn("slice", F.pmod(F.xxhash64("id"), slices).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
               .select("id", "key", "slice", (F.col("slice") != F.col("other")).alias("across"),
                       F.xxhash64("key", F.least("slice", "other"), F.greatest("slice", "other")).alias("block")))
    found = stored(members.join(coded, "id").repartition("block").sortWithinPartitions("block")
                   .mapInArrow(_compare_blocks(similarity), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "id", "root")
    grouped = (classes.select(*same, "id", "alike").join(links, "id", "left").join(components, "id", "left")
               .select(*same, (F.col("alike") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    alone = keyed.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (keyed.where("usable").join(grouped, same).select("id", "n_links", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))
