"""Packing of whole corpora into training sequences of a fixed number of tokens, without padding.

Documents are encoded and packed in blocks of some million tokens, each inside one
task, so nothing is shuffled and memory does not depend on the corpus.  In a block:

1. Whole windows are cut off documents that are longer than a window.  A histogram
   counts what remains of each length.
2. Shallow combinations fill a window exactly: some documents of one length and one
   of the length that is then missing.  Non-negative least squares finds how often
   each is to be repeated so that together they use up the histogram.
3. The repeat counts are rounded up, the largest first, as long as documents last.
   Those sequences hold uncut documents only.
4. What remains is laid end to end, longest first, and cut where a window is full.
   The last tokens of a block, fewer than a window, make sequences whose lengths are
   powers of two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexsets.llm.bpe import vocabulary

WINDOW = 2048
BLOCK_TOKENS = 1 << 23
SOLVER_STEPS = 60
#: The split pattern of byte-level vocabularies, as tiktoken's engine reads it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of this length, without white space or of nothing else, would take tiktoken quadratic time.
LONG_RUN = 2000


def has_long_run(text: str) -> bool:
    """Whether a run of LONG_RUN characters may be in the text.  Such a run covers one whole slice."""
    size = LONG_RUN // 2
    slices = (text[i : i + size] for i in range(0, len(text) - size + 1, size))
    return any(not (parts := s.split(None, 1)) or len(parts[0]) == size for s in slices)


@lru_cache(maxsize=1)
def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, for a byte-level vocabulary whose ids follow the order of its merges.

    Special tokens that stand in a text get their own ids.
    """
    own = vocabulary(path)
    special = set(own.special.values())
    merged = [i for pairs in own.merges for i in pairs.values()]
    if [i for _, i in sorted(merged)] != sorted(i for _, i in merged):
        return lambda text: np.frombuffer(own.encode(text), np.int32)
    ranks = {token: i for i, token in own.bytes_of.items() if i not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=own.special)

    def encode(text: str) -> np.ndarray:
        if has_long_run(text):
            return np.frombuffer(own.encode(text), np.int32)
        return fast.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    return encode


@lru_cache(maxsize=4)
def combinations(window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (length, times, other length) with length * times + other length = window."""
    times = (window - 1) // np.arange(1, window)
    length = np.repeat(np.arange(1, window), times)
    times = np.arange(len(length)) - np.repeat(np.cumsum(times) - times, times) + 1
    return length, times, window - length * times


def repeat_counts(histogram: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """How often to repeat each combination that the histogram has documents for: (length, times, other, repeats).

    Minimises the squared difference between the documents used and those there
    are, over non-negative repeats, by multiplicative updates.
    """
    length, times, other = combinations(window)
    there = (histogram[length] >= times + (length == other)) & (histogram[other] > 0)
    length, times, other = length[there], times[there], other[there]
    gather = lambda per_length: times * per_length[length] + per_length[other]
    target = gather(histogram.astype(float))
    repeats = target / (times * times + 1.0) / 8
    for _ in range(SOLVER_STEPS):
        used = np.bincount(length, times * repeats, window) + np.bincount(other, repeats, window)
        repeats *= target / np.maximum(gather(used), 1e-9)
    return length, times, other, repeats


def layout(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pack documents of the given token counts: (document, start, length, sequence, offset) of each piece.

    Pieces are in the order of documents and starts.  Every sequence is full or has a power of two as its length.
    """
    whole, rest = np.divmod(lengths, window)
    order = np.argsort(rest, kind="stable")
    histogram = np.bincount(rest, minlength=window)
    free, end = histogram.tolist(), np.cumsum(histogram)
    free[0] = 0

    length, times, other, repeats = repeat_counts(histogram, window)
    chosen = np.argsort(-repeats, kind="stable")
    members, sizes = [], []
    for a, k, b, x in zip(*(v[chosen].tolist() for v in (length, times, other, np.ceil(repeats - 1e-3).astype(int)))):
        x = min(x, free[a] // (k + 1)) if a == b else min(x, free[a] // k, free[b])
        for _ in range(x):
            members.append(order[end[a] - free[a] : end[a] - free[a] + k])
            free[a] -= k
            members.append(order[end[b] - free[b] : end[b] - free[b] + 1])
            free[b] -= 1
            sizes.append(k + 1)
    fitted = np.concatenate([order[:0], *members])
    left = np.concatenate([order[:0], *(order[end[n] - free[n] : end[n]] for n in range(window - 1, 0, -1) if free[n])])

    # Everything on one line: uncut sequences, then the residual documents, cut at the edges of windows.
    line = np.append(fitted, left)
    total = int(rest.sum())
    tail = [1 << bit for bit in range(window.bit_length() - 1, -1, -1) if total % window >> bit & 1]
    edges = np.append(np.arange(0, total - total % window + 1, window), total - total % window + np.cumsum(tail, dtype=np.int64))
    begins = np.cumsum(rest[line]) - rest[line]
    cuts = np.unique(np.append(begins, edges))[:-1] if total else edges[:0]
    at = np.searchsorted(begins, cuts, "right") - 1
    sequence = np.searchsorted(edges, cuts, "right") - 1
    ends = np.append(cuts[1:], total)[: len(cuts)]

    owner = np.repeat(np.arange(len(lengths)), whole)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = (np.append(owner, line[at]), np.append(first * window, whole[line[at]] * window + cuts - begins[at]),
              np.append(np.full(len(owner), window), ends - cuts), np.append(np.arange(len(owner)), len(owner) + sequence),
              np.append(np.zeros(len(owner), np.int64), cuts - edges[sequence]))
    in_order = np.lexsort((pieces[1], pieces[0]))
    return tuple(p[in_order] for p in pieces)


def _packer(path: str, end_id: int, window: int, block_tokens: int) -> Callable:
    def packed(ids: list[pa.Array], tokens: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(t) for t in tokens])
        document, start, length, sequence, offset = layout(lengths, window)
        bounds = np.append(0, np.cumsum(length * 4))
        data = pa.py_buffer(np.concatenate(tokens))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds.astype(np.int64)), data]).cast(pa.binary())
        batch = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).take(pa.array(document)), pa.array(start), pa.array(length), pieces, pa.array(lengths[document]),
             pa.array(first_sequence + sequence), pa.array(offset)],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return batch, first_sequence + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = token_encoder(path), np.array([end_id], np.int32)
        ids, tokens, waiting, sequence = [], [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for row, text in enumerate(batch.column("text"), 1):
                tokens.append(np.append(encode(text.as_py() or ""), closing))
                waiting += len(tokens[-1])
                if waiting >= block_tokens:
                    out, sequence = packed([*ids, batch.column("id").slice(done, row - done)], tokens, sequence)
                    yield out
                    ids, tokens, waiting, done = [], [], 0, row
            ids.append(batch.column("id").slice(done))
        if tokens:
            yield packed(ids, tokens, sequence)[0]

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW, block_tokens: int = BLOCK_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents, close each with `end_id`, and pack them into sequences of `window` tokens.

    One row per piece of a document: (id_col, start, length, ids, doc_tokens,
    sequence_id, offset).  `start` is the piece's place in its document, `offset` that
    in its sequence; `ids` are little-endian 32-bit numbers.  Sequences are full or have
    a power of two as their length, and lie in one partition each.

    `window` must be a power of two.  Null and empty texts hold the closing token
    alone.  Rows are packed as they are: repeated and null ids stay.  Other columns are
    not read.  Sequence numbers depend on how `docs` is partitioned, so store the
    result before reading it twice.  Every worker must be able to read `tokenizer_file`.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_packer(tokenizer_file, end_id, window, block_tokens),
                            f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
