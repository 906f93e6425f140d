"""Collocations: phrases of two and three words that occur together more often than their parts suggest.

1. Words are counted per language.  Frequent ones get ids by rank: 0 is the most frequent.
2. Every pair of neighbours is a cell of a table of rank by rank, cut into square tiles.
   Tiles near the origin are full and are counted with a dense bincount; the others are
   sorted lists of cells.  Each task sends the cells that it has found, and Spark adds
   them up, so the most frequent pair is one row for each task.
3. Frequent pairs get ids by rank in turn.  A phrase of three words is a pair of
   neighbouring pairs that overlap in a word, and is counted in the same way.

Every task holds the ids of the most frequent units only, up to a fixed number.  Rarer
ones go by their hashes, so their counts are just as exact.  Hashes have 63 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apexsets.llm.hash_filter import hash_filter, may_hold
from apexsets.llm.tables import stored
from apexsets.llm.words import Words, mix, words_of

LEAST_COUNT = 10
#: A phrase is dropped when a longer one accounts for this part of its occurrences, in percent.
INSIDE_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"

_BYTES = np.arange(256)
#: Full stop, comma, semicolon, colon, marks of exclamation and question, and line ends.
PIECE_ENDS = np.isin(_BYTES, [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D])
WORD_BYTES = ~PIECE_ENDS & ~np.isin(_BYTES, [0x20, 0x09])

#: The most units that have ranks, and so the length of the tables that tasks get.
RANKED_UNITS = 1 << 19
#: Only tiles whose ranks are all below this are counted densely, if they hold enough pairs.
DENSE_RANKS = 1 << 14
TILE = 1 << 8
#: Pairs that a task collects before it counts them.
HELD_PAIRS = 1 << 20
HELD_WORDS = 1 << 18
CHUNK_BYTES = 1 << 18
_HASHED = np.uint64(1 << 63)


@dataclass
class Units:
    """Frequent words or phrases: the most frequent ones with ranks, the others in a filter."""

    by_rank: np.ndarray
    hashes: np.ndarray
    ranks: np.ndarray
    others: np.ndarray | None

    def codes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each unit's rank, or its hash (negative) if it has none, and whether it may be frequent at all."""
        if not len(self.hashes):
            return hashes, np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        ranked = self.hashes[at] == hashes
        known = ranked if self.others is None else ranked | may_hold(self.others, hashes << 1)
        return np.where(ranked, self.ranks[at], hashes), known

    def hashes_of(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes < 0, codes, self.by_rank[np.maximum(codes, 0)]) if len(self.by_rank) else codes


def ranked_units(units: DataFrame, most: int = RANKED_UNITS) -> Units:
    """Rank the most frequent rows of `units` (hash, count), at most `most`; the driver gets those alone."""
    level = F.floor(F.log2("count") * 32).cast("int")
    levels = sorted(((r[0], r[1]) for r in units.groupBy(level.alias("level")).agg(F.count("*")).collect()), reverse=True)
    sizes = np.cumsum([n for _, n in levels])
    taken = int(np.searchsorted(sizes, most, "right"))
    top = units.where(level >= levels[taken - 1][0]).select("hash", "count").toArrow() if taken else None
    hashes = top["hash"].to_numpy() if top else np.zeros(0, np.int64)
    by_rank = hashes[np.lexsort((hashes, -top["count"].to_numpy()))] if top else hashes
    order = np.argsort(by_rank)
    others = hash_filter(units.where(level < levels[taken - 1][0] if taken else F.lit(True)).select(F.expr("hash << 1").alias("hash")), "hash") if taken < len(levels) else None
    return Units(by_rank, by_rank[order], order.astype(np.int32), others)


def joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of phrases that begin with `left` and end with `right`."""
    with np.errstate(over="ignore"):
        return (mix(left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(right.view(np.uint64))) | _HASHED).view(np.int64)


def word_hashes(words: Words, langs: pa.Array) -> np.ndarray:
    """A negative hash of each word together with the language of its text."""
    coded = langs.slice(words.lo, words.hi - words.lo).dictionary_encode()
    keys = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in coded.dictionary.to_pylist()], np.uint64)
    return (mix(words.hashes + keys[coded.indices.to_numpy()][words.owners()]) | _HASHED).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def added(tables: list[pa.Table]) -> list[pa.Table]:
        return [pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False).aggregate([("count", "sum")]).rename_columns(["lang", "word", "count"])]

    held: list[pa.Table] = []
    for batch in batches:
        for words in words_of(batch.column("text"), WORD_BYTES, CHUNK_BYTES):
            offsets = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
            own = pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.text[WORD_BYTES[words.text]]))
            langs = batch.column("lang").slice(words.lo, words.hi - words.lo).take(pa.array(words.owners()))
            held += added([pa.table({"lang": langs, "word": own, "count": pa.array(np.ones(len(own), np.int64))})])
            if sum(map(len, held)) > HELD_WORDS:
                held = added(held)
                if len(held[0]) > HELD_WORDS // 2:
                    yield from held[0].combine_chunks().to_batches()
                    held = []
    if held:
        yield from added(held)[0].combine_chunks().to_batches()


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [word_hashes(words, batch.column("lang")) for words in words_of(batch.column("word"), WORD_BYTES)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *hashes]))], ["lang", "word", "count", "hash"])


def packed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Two ranks as one number."""
    return left << 31 | right


def unpacked(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 31, pairs & ((1 << 31) - 1)


def count_ranked(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct packed pairs of ranks and how often each occurs: full tiles by bincount, the others sorted."""
    across = DENSE_RANKS // TILE
    left, right = unpacked(pairs)
    tile = np.where((left < DENSE_RANKS) & (right < DENSE_RANKS), left // TILE * across + right // TILE, across * across).astype(np.int32)
    full = np.flatnonzero(np.bincount(tile, minlength=across * across)[: across * across] >= TILE * TILE // 2)
    if len(full):
        place = np.full(across * across + 1, -1, np.int32)
        place[full] = np.arange(len(full))
        tile = place[tile]
        dense = tile >= 0
        counts = np.bincount((tile[dense] * TILE + left[dense] % TILE) * TILE + right[dense] % TILE)
        cell = np.flatnonzero(counts)
        tiles = full[cell // (TILE * TILE)]
        yield tiles // across * TILE + cell // TILE % TILE, tiles % across * TILE + cell % TILE, counts[cell]
        pairs = pairs[~dense]
    del left, right, tile
    pairs = np.sort(pairs)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    yield *unpacked(pairs[starts]), np.diff(starts, append=len(pairs))


def count_hashed(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of codes, of which one at least is a hash, and how often each occurs."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    fresh = np.ones(len(left), bool)
    fresh[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    starts = np.flatnonzero(fresh)
    return left[starts], right[starts], np.diff(starts, append=len(left))


def _pair_counter(levels: list[Units]) -> Callable:
    """Counts neighbouring units: of words with one level, of overlapping pairs with two."""
    def neighbours(words: Words, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = word_hashes(words, langs)
        ends = np.cumsum(PIECE_ENDS[words.text])
        together = ends[words.starts[1:]] == ends[words.ends[:-1] - 1]
        last = words.first[1:-1]
        together[last[(last > 0) & (last < len(hashes))] - 1] = False
        codes, known = levels[0].codes(hashes)
        for units in levels[1:]:
            both = np.flatnonzero(known[:-1] & known[1:] & together)
            hashes = joined_hashes(hashes[:-1], hashes[1:])
            codes, known, together = hashes.copy(), np.zeros(len(hashes), bool), together[1:]
            codes[both], known[both] = units.codes(hashes[both])
        both = np.flatnonzero(known[:-1] & known[1:] & together)
        left, right = codes[both], codes[both + 1]
        ranked = (left >= 0) & (right >= 0)
        return packed(left[ranked], right[ranked]), left[~ranked], right[~ranked]

    def cells(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, left, right = (np.concatenate(column) for column in zip(*held))
        held.clear()
        for columns in chain([count_hashed(left, right)], count_ranked(pairs)):
            for lo in range(0, len(columns[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[lo : lo + (1 << 16)]) for c in columns], ["left", "right", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in words_of(batch.column("text"), WORD_BYTES, CHUNK_BYTES):
                if len(words.starts) > len(levels):
                    held.append(neighbours(words, batch.column("lang")))
                    size += len(held[-1][0]) + len(held[-1][1])
                if size > HELD_PAIRS:
                    yield from cells(held)
                    size = 0
        if held:
            yield from cells(held)

    return count


def _hasher(units: Units) -> Callable:
    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (units.hashes_of(batch.column(side).to_numpy()) for side in ("left", "right"))
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(joined_hashes(left, right)), batch.column("count")],
                                             ["left", "right", "hash", "count"])

    return add_hashes


def frequent_pairs(texts: DataFrame, levels: list[Units], least_count: int) -> DataFrame:
    """Neighbouring units that occur `least_count` times: (left, right, hash, count), all by hash."""
    counted = (texts.mapInArrow(_pair_counter(levels), "left long, right long, count long")
               .groupBy("left", "right").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count))
    return counted.mapInArrow(_hasher(levels[-1]), "left long, right long, hash long, count long")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP, ranked: int = RANKED_UNITS,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has two or three words of one piece of text and occurs a >= `least_count`
    times.  l and r count its two parts at the cut where 1,000,000 * a * a / (l * r),
    rounded down, is smallest; that is its score.  n counts all words of the language.
    Phrases that mostly occur inside a longer one are left out.

    Null texts count as empty, a null language as "und".  Repeated rows count each time.
    An empty table gives no rows.  Other columns are not read.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counted = stored(texts.mapInArrow(_count_words, "lang string, word string, count long")
                     .groupBy("lang", "word").agg(F.sum("count").alias("count")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    words = stored(counted.where(F.col("count") >= least_count).mapInArrow(_hash_words, "lang string, word string, count long, hash long"), "frequent-words")

    levels = [ranked_units(words, ranked)]
    pairs = stored(frequent_pairs(texts, levels, least_count), "word-pairs")
    levels.append(ranked_units(pairs, ranked))
    triples = stored(frequent_pairs(texts, levels, least_count), "word-triples")

    first = words.select(F.col("hash").alias("left"), "lang", F.col("word").alias("word_1"), F.col("count").alias("count_1"))
    second = words.select(F.col("hash").alias("right"), F.col("word").alias("word_2"), F.col("count").alias("count_2"))
    named = stored(pairs.join(first, "left").join(second, "right").drop("left", "right"), "named-pairs")

    score = lambda l, r: F.expr(f"1000000 * CAST(count AS DECIMAL(16, 0)) * count div (CAST({l} AS DECIMAL(19, 0)) * {r})")
    longer = (triples.select(F.explode(F.array("left", "right")).alias("hash"), F.col("count").alias("longer"))
              .groupBy("hash").agg(F.max("longer").alias("longer")))
    two = (named.join(longer, "hash", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("count")))
           .select("lang", F.concat_ws(" ", "word_1", "word_2").alias("phrase"), F.col("count").alias("a"),
                   F.col("count_1").alias("l"), F.col("count_2").alias("r"), score("count_1", "count_2").alias("score")))
    begin = named.select(F.col("hash").alias("left"), "lang", "word_1", "count_1", "word_2", F.col("count").alias("count_12"))
    end = named.select(F.col("hash").alias("right"), F.col("word_2").alias("word_3"), F.col("count_2").alias("count_3"), F.col("count").alias("count_23"))
    three = (triples.join(begin, "left").join(end, "right")
             .withColumn("early", score("count_1", "count_23")).withColumn("late", score("count_12", "count_3"))
             .select("lang", F.concat_ws(" ", "word_1", "word_2", "word_3").alias("phrase"), F.col("count").alias("a"),
                     F.when(F.col("early") <= F.col("late"), F.col("count_1")).otherwise(F.col("count_12")).alias("l"),
                     F.when(F.col("early") <= F.col("late"), F.col("count_23")).otherwise(F.col("count_3")).alias("r"),
                     F.least("early", "late").alias("score")))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")
    return (two.union(three).withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(slices)))
            .withColumn("rank", rank("lang", "slice")).where(F.col("rank") <= top)
            .withColumn("rank", rank("lang")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
