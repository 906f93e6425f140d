"""Words and shingles of whole texts as hashes, found by numpy over an Arrow column's UTF-8 bytes.

All word patterns used here are sets of bytes, so one pass over the buffer finds
every word of a batch.  A word's 64-bit hash comes from prefix sums of a
polynomial over its bytes: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: ASCII upper case to lower case; every other byte stays.
FOLD = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words of letters and digits: 0-9, a-z and all bytes of non-ASCII characters.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Words of letters: a-z and all bytes of non-ASCII characters.
LETTERS = ALNUM & (_BYTES >= 0x61)
#: Words between ASCII white space.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of texts `lo` to `hi` of a batch; text i has words first[i] to first[i+1]."""

    lo: int
    hi: int
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    prefix: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans; equal bytes have equal hashes wherever they stand."""
        _, down = _power_tables(len(self.prefix))
        return mix((self.prefix[ends] - self.prefix[starts]) * down[starts])


    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` bytes inside words, and the word that each lies in."""
        made = np.maximum(self.ends - self.starts - size + 1, 0)
        word = np.repeat(np.arange(len(made)), made)
        at = np.arange(len(word)) + np.repeat(self.starts - (np.cumsum(made) - made), made)
        return self.hash_spans(at, at + size), word

    def owners(self) -> np.ndarray:
        """The text, counted from `lo`, that each word stands in."""
        return np.repeat(np.arange(self.hi - self.lo), self.counts)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of a string or binary column; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds.astype(np.int64)


def words_of(texts: pa.Array, word_bytes: np.ndarray, chunk_bytes: int = CHUNK_BYTES, fold: bool = True) -> Iterator[Words]:
    """Yield the words of all texts, in chunks of whole texts of about `chunk_bytes`.

    With `fold`, upper-case ASCII letters count as lower case.  Null and empty texts have no words.
    """
    data, bounds = text_buffers(texts)
    lo, n = 0, len(texts)
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + chunk_bytes, "right")) - 1)
        text = data[bounds[lo] : bounds[hi]]
        text = FOLD[text] if fold else text
        cuts = bounds[lo : hi + 1] - bounds[lo]
        inside = np.zeros(len(text) + 1, bool)
        inside[:-1] = word_bytes[text]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        closes = np.zeros(len(text) + 1, bool)
        closes[1:] = inside[:-1] & ~inside[1:]
        full = cuts[1:][cuts[1:] > cuts[:-1]]
        closes[full[inside[full - 1]]] = True
        starts = np.flatnonzero(begins)
        up, _ = _power_tables(len(text) + 1)
        prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=prefix[1:])
        yield Words(lo, hi, np.searchsorted(starts, cuts), starts, np.flatnonzero(closes), text, prefix)
        lo = hi


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct `size`-word shingles, as sorted 48-bit hashes.

    Returns all hashes and the bounds of each text's part.  A text of fewer
    words has its whole sequence as one shingle; a text without words has none.
    """
    counts, hashes = words.counts, np.append(words.hashes, np.zeros(size, np.uint64))
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = np.append(0, np.cumsum(made))
    owner = np.repeat(np.arange(len(counts)), made)
    at = np.arange(total[-1]) + np.repeat(words.first[:-1] - total[:-1], made)
    width = np.minimum(counts, size)[owner] if len(counts) and counts.min() < size else None
    shingles = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = hashes[at + k]
        if width is not None:
            word = np.where(width > k, word, np.uint64(size - k))
        shingles = shingles * np.uint64(_BASE) + word
    keys = _sorted_by_owner(mix(shingles) >> np.uint64(16), owner, total)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    fresh[total[:-1][made > 0]] = True
    return keys[fresh], np.append(0, np.cumsum(fresh))[total]


def _sorted_by_owner(values: np.ndarray, owner: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Sort 48-bit values within each owner's part, in one sort per 65,536 owners."""
    out = np.empty_like(values)
    for lo in range(0, len(total) - 1, 1 << 16):
        part = slice(total[lo], total[min(lo + (1 << 16), len(total) - 1)])
        tagged = (owner[part] - lo).astype(np.uint64) << np.uint64(48) | values[part]
        tagged.sort()
        out[part] = tagged & np.uint64((1 << 48) - 1)
    return out
