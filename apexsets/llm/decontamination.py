"""Find benchmark passages in training texts with a positional inverted index.

The index is a table of shards: each row holds the postings of about one
megabyte of whole texts, sorted by term and position.  A phrase's occurrences
come from intersecting its terms' postings, each shifted by the term's place in
the phrase, from the shard's rarest term to its most frequent one.  A search
reads the index without a shuffle, and one stored index serves many searches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexsets.llm.tables import stored
from apexsets.llm.words import ALNUM, words_of

PHRASE_WORDS = 10
#: Positions left free between two texts of a shard, so that no phrase spans them.
TEXT_GAP = 64
#: Most benchmark text, in bytes, that one search sends to every task.
SEARCH_BYTES = 4_000_000

_MATCH = pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), ALNUM):
            counts, hashes = words.counts, words.hashes
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else order
            position = order + np.repeat(np.arange(len(counts)), counts)[order] * TEXT_GAP
            one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), batch.column("id").slice(words.lo, len(counts))),
                 one(counts.astype(np.int32), pa.int32()), one(ordered[heads].view(np.int64), pa.int64()),
                 one(np.append(heads, len(ordered)).astype(np.int32), pa.int32()), one(position.astype(np.int32), pa.int32())],
                ["ids", "n_words", "terms", "heads", "positions"])


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every word of every text, one row per shard.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case.  `terms` holds sorted word hashes; the postings of term i are
    positions[heads[i]:heads[i+1]].  Null and empty texts are listed with no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_shards, f"ids array<{kind}>, n_words array<int>, terms array<long>, heads array<int>, positions array<int>")


def phrases_of(texts: pa.Array, size: int = PHRASE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of `size` words, as rows of hashes, with their lengths and text numbers.

    A text of fewer words, but not none, is one phrase, padded with zeros.
    """
    terms, lengths, owners = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for words in words_of(texts, ALNUM):
        hashes = words.hashes
        for i, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:])):
            if hi > lo:
                own = np.append(hashes[lo:hi], np.zeros(max(0, size - (hi - lo)), np.uint64))
                terms.append(np.lib.stride_tricks.sliding_window_view(own, size))
                lengths.append(np.full(len(terms[-1]), min(size, hi - lo)))
                owners.append(np.full(len(terms[-1]), words.lo + i))
    return np.concatenate(terms), np.concatenate(lengths), np.concatenate(owners)


def occurrences(terms: np.ndarray, heads: np.ndarray, positions: np.ndarray, phrases: np.ndarray, lengths: np.ndarray,
                slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and start positions of all occurrences in one shard.

    With `slack`, every word may stand up to that many places from where the
    phrase has it, as seen from the phrase's rarest word.
    """
    if not len(terms) or not len(phrases):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    padding = np.arange(phrases.shape[1]) >= lengths[:, None]
    term = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    postings = np.where(terms[term] == phrases, heads[term + 1] - heads[term], 0)
    postings[padding] = np.iinfo(np.int64).max
    able = np.flatnonzero(postings.min(axis=1) > 0)
    rarest = np.argsort(postings[able], axis=1, kind="stable")
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(heads)) << 32 | positions
    first = term[able, rarest[:, 0]]
    found = heads[first + 1] - heads[first]
    row = np.repeat(np.arange(len(able)), found)
    at = np.repeat(heads[first] - np.append(0, np.cumsum(found)[:-1]), found) + np.arange(found.sum())
    start = positions[at].astype(np.int64) - rarest[row, 0]
    for step in range(1, phrases.shape[1]):
        place = rarest[row, step]
        wanted = term[able[row], place] << 32
        low = wanted | np.maximum(start + place - slack, 0)
        near = np.searchsorted(keys, low)
        there = keys[np.minimum(near, len(keys) - 1)]
        kept = ((there >= low) & (there <= wanted + start + place + slack)) | (place >= lengths[able[row]])
        row, start = row[kept], start[kept]
    return able[row], start


def _searcher(phrases: np.ndarray, lengths: np.ndarray, items: pa.Array, slack: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column("ids").slice(i, 1).flatten()
                n_words, terms, heads, positions = (batch.column(c).slice(i, 1).flatten().to_numpy() for c in ("n_words", "terms", "heads", "positions"))
                phrase, start = occurrences(terms.view(np.uint64), heads.astype(np.int64), positions, phrases, lengths, slack)
                text_starts = np.append(0, np.cumsum(n_words.astype(np.int64) + TEXT_GAP))
                text = np.searchsorted(text_starts, start, "right") - 1
                order = np.lexsort((phrase, start, text))
                text, phrase, start = text[order], phrase[order], start[order]
                matches = pa.StructArray.from_arrays(
                    [items.take(pa.array(phrase)), pa.array(start - text_starts[text], pa.int32()), pa.array(lengths[phrase], pa.int32())], fields=list(_MATCH))
                bounds = pa.array(np.searchsorted(text, np.arange(len(ids) + 1)), pa.int32())
                shard = pa.array(np.full(len(ids), batch.column("shard")[i].as_py()))
                yield pa.RecordBatch.from_arrays([shard, pa.array(np.arange(len(ids))), ids, pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(bounds, matches)],
                                                 ["shard", "place", "id", "n_words", "matches"])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", slack: int = 0, search_bytes: int = SEARCH_BYTES) -> DataFrame:
    """Every occurrence in `docs` of 10 consecutive words of a benchmark item.

    Returns one row per row of `docs`: (id_col, n_words, matches), where matches
    is an array of (item, start, words): the item's id as a string, and the place
    of the occurrence in the text's words.  Items of fewer than 10 words match as
    a whole; null, empty and wordless items match nothing, as do null and empty
    texts, which have 0 words.  `slack` also finds inexact neighbours (see
    `occurrences`).  A benchmark of more than `search_bytes` is searched in blocks.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // search_bytes + 1
    index = stored(positional_index(docs, id_col, text_col).withColumn("shard", F.monotonically_increasing_id()), "positions")

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        texts, names = (own[c].combine_chunks() for c in ("text", "item"))
        phrases, lengths, owners = phrases_of(texts)
        return index.mapInArrow(_searcher(phrases, lengths, names.take(pa.array(owners)), slack),
                                f"shard long, place long, id {kind}, n_words long, matches array<struct<item:string,start:int,words:int>>")

    found = search(0)
    if blocks > 1:
        for block in range(1, blocks):
            found = found.union(stored(search(block).where(F.size("matches") > 0), "matches"))
        found = found.groupBy("shard", "place").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select(F.col("id").alias(id_col), "n_words", "matches")
