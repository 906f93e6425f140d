"""Text quality from supervised subword embeddings.

Words and byte n-grams are hashed to learned vectors.  A text is the average of
its vectors; a softmax layer turns that into class probabilities.  Both are
trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from apexsets.llm.tables import bounded_sample, fitted
from apexsets.llm.words import NON_SPACE, words_of

TRAINING_ROWS = 6_000
BUCKETS = 1 << 16
DIMENSIONS = 8
GRAM_BYTES = (2, 4)
#: The feature of words that repeat the word before them.
REPEATED = 0
EPOCHS = 5
LEARNING_RATE = 0.5


def features_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of texts: first and last text, feature buckets, and the text of each.

    Case is kept: it tells shouting from prose.  All words that repeat the word
    before them share one more feature, which shows babble.
    """
    for words in words_of(texts, NON_SPACE, fold=False):
        owner = words.owners()
        hashes = words.hashes
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
        buckets, texts_of = [hashes, np.full(len(again), REPEATED, np.uint64)], [owner, owner[again]]
        for size in GRAM_BYTES:
            hashes, word = words.grams(size)
            buckets.append(hashes + np.uint64(size))
            texts_of.append(owner[word])
        yield words.lo, words.hi, (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(texts_of)


def fit_classes(texts: pa.Array, classes: np.ndarray, n_classes: int = 2) -> np.ndarray:
    """Train, and return what each feature bucket adds to each class's score: its vector times the softmax layer.

    Texts without features are skipped.  One random seed makes runs repeatable.
    """
    examples = []
    for lo, hi, buckets, owner in features_of(texts):
        order = np.argsort(owner, kind="stable")
        for i, own in enumerate(np.split(buckets[order], np.searchsorted(owner[order], np.arange(1, hi - lo)))):
            if len(own):
                kinds, counts = np.unique(own, return_counts=True)
                examples.append((kinds.astype(np.int32), (counts / len(own)).astype(np.float32), classes[lo + i]))
    random = np.random.default_rng(11)
    vectors = random.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, n_classes), np.float32)
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            kinds, share, own_class = examples[i]
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            mean = share @ vectors[kinds]
            scores = np.exp((logits := mean @ layer) - logits.max())
            error = scores / scores.sum()
            error[own_class] -= 1
            change = layer @ error
            layer -= rate * np.outer(mean, error)
            vectors[kinds] -= rate * len(kinds) ** 0.5 * share[:, None] * change
    return vectors @ layer


def class_probability(weights: np.ndarray, of_class: int = 1) -> Callable[[Column | str], Column]:
    """A column function from text to the probability of one class.

    Null and empty texts, and texts of white space, give the same neutral probability for each class.
    """
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for lo, hi, buckets, owner in features_of(texts):
            count = np.maximum(np.bincount(owner, minlength=hi - lo), 1)
            logits = np.stack([np.bincount(owner, column[buckets], hi - lo) / count for column in weights.T], axis=1)
            parts = np.exp(logits - logits.max(axis=1, keepdims=True))
            out.append(parts[:, of_class] / parts.sum(axis=1))
        return pa.array(np.concatenate(out))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(score, DoubleType()).asNondeterministic()


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on at most about `most_rows` of the documents that `labels` marks with 0 or 1."""
    chosen = bounded_sample(labels.where(F.col(label_col).isin(0, 1)), id_col, most_rows).select(id_col, F.col(label_col).alias("label"))
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")
    return fitted(sample, lambda rows: fit_classes(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64)))
