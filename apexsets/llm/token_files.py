"""Token-id files with random access: directly addressable codes.

An id is split into chunks of eight bits.  Level 0 holds the low chunk of every
id; a bitmap says which ids go on, and level 1 holds the next chunk of those
alone, and so on.  A directory with the number of set bits before every 512th
place finds an id's place in the next level, so any token is read without
decoding its neighbours.

A file set is a Parquet folder whose rows are segments of a few megabytes of
text, in order of the documents' ids.  Spark's commit protocol makes each
write whole, on any storage that Spark reaches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BITS = 8
BLOCK_BITS = 512
SEGMENT_BYTES = 4 << 20
#: Encoded words that a worker remembers before it starts afresh.  Each takes about 30 bytes.
REMEMBERED_WORDS = 2_000_000
#: Stands between words that are encoded in one call: a control character between blanks.
MARK = " \x01 "
WORDS_PER_LINE = 64


class Codes:
    """One sequence of ids in directly addressable form."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, np.uint32) for x in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Levels, continuation bitmaps and rank directories of `ids`."""
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            levels.append((rest & np.uint32((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes())
            rest = rest >> np.uint32(CHUNK_BITS)
            more = rest > 0
            if not more.any():
                return levels, bitmaps, ranks
            bits = np.packbits(np.append(more, np.zeros(-len(more) % BLOCK_BITS, bool)))
            per_block = np.bitwise_count(bits).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint32)
            bitmaps.append(bits.tobytes())
            ranks.append((np.cumsum(per_block, dtype=np.uint32) - per_block).tobytes())
            rest = rest[more]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places, each found through bitmap and directory alone."""
        places = np.asarray(places, np.int64)
        ids = self.levels[0][places].astype(np.uint32)
        asked = np.arange(len(places))
        for level, (bits, ranks) in enumerate(zip(self.bitmaps, self.ranks), 1):
            on = bits[places >> 3] >> (7 - (places & 7)) & 1 == 1
            asked, places = asked[on], places[on]
            if not len(places):
                break
            blocks = places // BLOCK_BITS
            own = np.unpackbits(bits.reshape(-1, BLOCK_BITS // 8)[blocks], axis=1)
            before = (own * (np.arange(BLOCK_BITS) < (places % BLOCK_BITS)[:, None])).sum(axis=1, dtype=np.int64)
            places = ranks[blocks].astype(np.int64) + before
            ids[asked] |= self.levels[level][places].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
        return ids

    def all(self) -> np.ndarray:
        """Every id in order, in one pass over each level."""
        ids = self.levels[0].astype(np.uint32)
        on = np.arange(len(ids))
        for level, bits in enumerate(self.bitmaps, 1):
            on = on[np.unpackbits(bits, count=len(on)).view(bool)]
            ids[on] |= self.levels[level].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
        return ids


class WordIds:
    """Encodes texts word by word between blanks, and remembers the ids of words.

    For vocabularies that drop white space, so that a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def encode_words(self, words: list[str]) -> pa.Array:
        """Each word's ids.  One call takes many words, each behind a mark that has an id of its own."""
        lines = [MARK + MARK.join(words[i : i + WORDS_PER_LINE]) for i in range(0, len(words), WORDS_PER_LINE)]
        mark, *found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast([MARK, *lines], add_special_tokens=False)]
        ids = np.concatenate([mark[:0], *found])
        marked = np.isin(ids, mark)
        if len(mark) != 1 or marked.sum() != len(words):  # some word holds the mark itself
            return pa.array([x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)], self.ids.type)
        starts = np.flatnonzero(marked) - np.arange(len(words))
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids) - len(words)), pa.int32()), pa.array(ids[~marked]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.  A null text has none."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        unknown = coded.dictionary.filter(pc.is_null(pc.index_in(coded.dictionary, self.words)))
        if len(self.words) + len(unknown) > REMEMBERED_WORDS:
            self.words, self.ids, unknown = self.words[:0], self.ids[:0], coded.dictionary
        self.words, self.ids = pa.concat_arrays([self.words, unknown]), pa.concat_arrays([self.ids, self.encode_words(unknown.to_pylist())])

        place = pc.index_in(coded.dictionary, self.words).to_numpy()[coded.indices.to_numpy()]
        bounds, known = self.ids.offsets.to_numpy(), self.ids.values.to_numpy()
        first, counts = bounds[place], np.diff(bounds)[place]
        ends = np.append(0, np.cumsum(counts, dtype=np.int64))
        ids = known[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


_SEGMENT = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), *((c, pa.list_(pa.binary())) for c in ("levels", "bitmaps", "ranks"))])


def _packer(path: str, end_id: int | None) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, known = TaskContext.get().partitionId(), 0, word_ids(path)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(size // SEGMENT_BYTES)) + 1), len(batch)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                some = batch.slice(lo, hi - lo)
                tokens, lengths = known.encode(some.column("text"))
                if end_id is not None:
                    tokens, lengths = np.insert(tokens, np.cumsum(lengths), end_id), lengths + 1
                row = [part, first, len(tokens), some.column("id").to_numpy(), lengths, *Codes.pack(tokens)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT)], schema=_SEGMENT)
                first += len(tokens)

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode `docs` and write the ids under `path`, in ascending order of an integer id column.

    `tokenizer_file` is a vocabulary of the tokenizers library that drops white
    space; every worker must be able to read it.  `end_id` closes each document.
    Null and empty texts have no ids of their own.  Rows that repeat an id stay
    side by side.  An existing `path` is an error.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_packer(tokenizer_file, end_id), "part int, first_token long, n_tokens long, ids array<long>, lengths array<long>, "
                                                  "levels array<binary>, bitmaps array<binary>, ranks array<binary>")
     .write.parquet(path))


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The written segments, with `start`, the number of tokens in all earlier ones.

    Parts are as many as the writing job had tasks, so their totals fit the driver.
    """
    rows = spark.read.parquet(path)
    totals = sorted((r[0], r[1]) for r in rows.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in totals)])
    starts = spark.createDataFrame([(part, int(b)) for (part, _), b in zip(totals, before)], "part int, before long")
    return rows.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before", "first_token")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            take = lambda name: batch.column(name)[row].as_py()
            ids = Codes(take("levels"), take("bitmaps"), take("ranks")).all().astype("<u4", copy=False)
            lengths = batch.column("lengths")[row].values
            ends = np.cumsum(lengths.to_numpy())
            offsets = pa.array(np.append(0, ends * 4), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[row].values, pa.array(take("start") + ends - lengths.to_numpy()), lengths,
                 pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)])],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids: (doc_id, start, n_tokens, ids).

    `start` counts the tokens of all documents before it; `ids` are little-endian
    unsigned 32-bit numbers.
    """
    return segments(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def tokens_at(spark: SparkSession, path: str, places: list[int]) -> DataFrame:
    """The tokens at the given places of the whole file set: (place, token).  Places outside it give no row."""
    wanted = np.unique(np.array(places, np.int64))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, n = (batch.column(c)[row].as_py() for c in ("start", "n_tokens"))
                own = wanted[(wanted >= start) & (wanted < start + n)]
                if len(own):
                    codes = Codes(*(batch.column(c)[row].as_py() for c in ("levels", "bitmaps", "ranks")))
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(codes.at(own - start).astype(np.int64))], ["place", "token"])

    return segments(spark, path).mapInArrow(look_up, "place long, token long")
