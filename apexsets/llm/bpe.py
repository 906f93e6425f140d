"""Byte-level byte-pair encoding and decoding.

A text is cut at special tokens and into pieces by the usual pattern for
byte-level vocabularies.  A piece is a doubly linked list of symbols; a heap
holds the possible merges by rank and place.  The best merge is applied and the
merges of its new neighbours are added; entries whose symbols have changed since
are skipped when they come up.  So a piece of n bytes takes O(n log n) steps,
however long it is.  Decoding joins the vocabulary's byte strings.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

#: Contractions, words, numbers, other signs and white space, words and signs with at most one leading space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space inside or at the end of white space.  Without one, every space begins a piece.
INNER_SPACE = re.compile(r"\s (?!\S)")
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 100
#: The bits of a heap entry that hold a symbol's place; the rank is above them.
PLACE = (1 << 32) - 1
#: Marks a symbol that was merged into its left neighbour.
GONE = -1


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary(dict):
    """A byte-level vocabulary; as a mapping, it gives the ids of a text without special tokens, as 32-bit numbers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in content["model"]["vocab"].items()}
        ids = {token: i for i, token in self.bytes_of.items()}
        self.of_byte = [ids[bytes([b])] for b in range(256)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        vocab = content["model"]["vocab"]
        #: By left id: right id to (rank above all places, merged id).
        self.merges: list[dict[int, tuple[int, int]]] = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (a, b) in enumerate(pairs):
            self.merges[vocab[a]][vocab[b]] = (rank * (PLACE + 1), vocab[a + b])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None

    def __missing__(self, text: str) -> bytes:
        pieces = PIECE.findall(text)
        if len(pieces) != 1:
            return b"".join([self[piece] for piece in pieces])
        ids = array("i", self.merge(text.encode())).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(text) <= LONGEST_REMEMBERED:
            self[text] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        symbols = [self.of_byte[b] for b in piece]
        end, merges = len(symbols), self.merges
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [found[0] + i for i, found in enumerate([merges[a].get(b) for a, b in pairwise(symbols)]) if found]
        heapify(heap)
        while heap:
            best = heappop(heap)
            i = best & PLACE
            right = after[i]
            if symbols[i] < 0 or right == end:
                continue
            found = merges[symbols[i]].get(symbols[right])
            if not found or found[0] + i != best:
                continue
            merged = symbols[i] = found[1]
            symbols[right] = GONE
            right = after[i] = after[right]
            if right < end:
                before[right] = i
                if found := merges[merged].get(symbols[right]):
                    heappush(heap, found[0] + i)
            left = before[i]
            if left >= 0 and (found := merges[symbols[left]].get(merged)):
                heappush(heap, found[0] + left)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as 32-bit numbers."""
        parts = self.special_pattern.split(text) if any(t in text for t in self.special) else [text]
        ids = []
        for k, part in enumerate(parts):
            if k % 2:
                ids.append(array("i", [self.special[part]]).tobytes())
            elif INNER_SPACE.search(part):
                ids.append(self[part])
            else:
                words = part.split(" ")
                ids.append(self[words[0]])
                ids.extend([self[" " + word] for word in words[1:]])
        return b"".join(ids)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encoder(path: str) -> Callable[[Column | str], Column]:
    """A column function from text to token ids, for the vocabulary file at `path`.

    The file must be readable by every worker.  Null counts as empty; empty text has no ids.
    Special tokens that stand in a text get their own ids.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(path)
        for texts in batches:
            ids = [own.encode(text.as_py() or "") for text in texts]
            bounds = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), np.frombuffer(b"".join(ids), np.int32))

    return arrow_udf(encode, ArrayType(IntegerType(), False))


def decoder(path: str) -> Callable[[Column | str], Column]:
    """A column function from token ids back to text; null gives null, no ids give empty text.

    Bytes that are not valid UTF-8 become replacement characters.
    """
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary(path)
        for lists in batches:
            yield pa.array([None if not ids.is_valid else own.decode(ids.values.to_numpy().tolist()) for ids in lists], pa.string())

    return arrow_udf(decode, StringType())
