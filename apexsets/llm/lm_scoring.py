"""Language-model scores from a hashed maximum-entropy model over word classes.

A token's probability is P(class | context) * P(token | class).  Frequent tokens
are classes of their own; the others share classes by their last bytes.  The
class model is a softmax over hashed context features: the word before, the two
words before, and the word before last alone (a skip feature).  Its weights come
from gradient updates that take turns with the texts, so that together they use
each token once: every task sums its gradient over its part of the corpus, the sums
are added up in a tree, and the driver steps.  Within a class, tokens follow their
counts in the whole corpus.

Counts are exact for every token.  A table of bounded size with the most
frequent tokens goes to every task; the rare rest is joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexsets.llm.tables import stored
from apexsets.llm.words import NON_SPACE, Words, mix, words_of

#: The hash of the token that ends every text.
END = np.uint64(1)
ENDING_CLASSES = 32
WORD_CLASSES = 32
CLASSES = ENDING_CLASSES + WORD_CLASSES
FEATURES = 3
BUCKETS = 1 << 11
#: Every text takes part in one of so many gradient updates.
UPDATES = 4
LARGEST_STEP = 1.5
#: Most tokens in the table that goes to every task.
FREQUENT_TOKENS = 400_000
#: Gradients that one task of the summing tree adds up.
TREE_WIDTH = 32
_BLOCK = 1 << 14


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word hashes with END after them, the bounds of each text's part, and classes by last bytes."""
    counts = words.counts
    bounds = np.append(0, np.cumsum(counts + 1))
    tokens, shapes = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
    place = np.arange(len(words.starts)) + words.owners()
    tokens[place] = words.hashes
    shapes[place] = (words.hash_spans(np.maximum(words.ends - 2, words.starts), words.ends) % np.uint64(ENDING_CLASSES)).astype(np.int64)
    return tokens, bounds, shapes


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), NON_SPACE, chunk_bytes=1 << 22):
            tokens, _, shapes = tokens_of(words)
            kinds, at, counts = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(shapes[at], pa.int32()), pa.array(counts)], ["token", "shape", "n"])


@dataclass
class ClassModel:
    frequent: np.ndarray  # sorted hashes of the tokens in the table that goes to every task
    counts: np.ndarray  # their counts
    own_class: np.ndarray  # the class of each that is one of its own, else -1
    mass: np.ndarray  # log10 of each class's share of the corpus
    weights: np.ndarray  # context bucket x class

    def classes_of(self, tokens: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and its count or 0 where the table lacks it."""
        kinds, back = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(self.frequent, kinds), len(self.frequent) - 1)
        there = self.frequent[at] == kinds
        own = np.where(there, self.own_class[at], -1)[back]
        return np.where(own >= 0, own, shapes), np.where(there, self.counts[at], 0)[back]

    def log_shares(self, contexts: np.ndarray) -> np.ndarray:
        """Natural logarithms of all class probabilities for rows of context buckets."""
        scores = self.weights[contexts].sum(axis=1) + (self.mass * np.log(10)).astype(np.float32)
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def contexts_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The context buckets of every token: word before, two words before, and word before last."""
    before = np.append(END, tokens[:-1])
    before[bounds[:-1]] = END
    last = np.append(END, before[:-1])
    last[bounds[:-1]] = END
    kinds = (before, before * np.uint64(3) + last + np.uint64(5), last + np.uint64(7))
    return np.stack([mix(k) % np.uint64(BUCKETS) for k in kinds], axis=1).astype(np.int64) + np.arange(FEATURES) * BUCKETS


def _gradient(model: ClassModel, update: int) -> Callable:
    """Sums of seen and expected classes for every context bucket, over one task's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((FEATURES * BUCKETS, CLASSES), np.float32)
        expected = np.zeros_like(seen)
        for batch in batches:
            for words in words_of(batch.column("text").take(pa.array(np.arange(update, len(batch), UPDATES))), NON_SPACE):
                tokens, bounds, shapes = tokens_of(words)
                contexts = contexts_of(tokens, bounds)
                classes, _ = model.classes_of(tokens, shapes)
                seen += np.bincount((contexts * CLASSES + classes[:, None]).ravel(), minlength=seen.size).reshape(seen.shape)
                for lo in range(0, len(tokens), _BLOCK):
                    block = contexts[lo : lo + _BLOCK]
                    shares = np.exp(model.log_shares(block))
                    for column in block.T:
                        order = np.argsort(column, kind="stable")
                        heads = np.flatnonzero(np.append(True, np.diff(column[order]) > 0))
                        expected[column[order][heads]] += np.add.reduceat(shares[order], heads, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([np.stack([seen, expected]).tobytes()], pa.binary())], ["sums"])

    return run


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | None = None
    for batch in batches:
        for row in batch.column("sums"):
            own = np.frombuffer(row.as_buffer(), np.float32)
            total = own.copy() if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _tree_sum(rows: DataFrame, parts: int) -> np.ndarray:
    while parts > 1:
        parts = -(-parts // TREE_WIDTH)
        rows = rows.repartition(parts).mapInArrow(_add_sums, "sums binary")
    return np.frombuffer(rows.first()[0], np.float32).reshape(2, FEATURES * BUCKETS, CLASSES)


def gradient_step(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """A step along the gradient of the log-likelihood, seen - expected, over its curvature in each weight.

    A token's FEATURES weights share the step.
    """
    return np.clip((seen - expected) / (expected + 1), -LARGEST_STEP, LARGEST_STEP) / FEATURES


@dataclass
class Vocabulary:
    counts: DataFrame  # token, shape, n
    tokens: int
    kinds: int

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.kinds + 1)


def fit(texts: DataFrame) -> tuple[Vocabulary, ClassModel]:
    """Count every token of a column `text` and train the class model on it."""
    counts = stored(texts.mapInArrow(_count_tokens, "token long, shape int, n long").groupBy("token", "shape").agg(F.sum("n").alias("n")), "token-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(counts, tokens, kinds)
    # The table takes all tokens above the count at which they become too many.
    least = held = 0
    for n, alike in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        held += alike
        if held > FREQUENT_TOKENS:
            least = n
            break
    top = counts.where(F.col("n") > least).toArrow()
    frequent = top["token"].to_numpy().view(np.uint64) if top.num_rows else np.array([END])
    number = top["n"].to_numpy() if top.num_rows else np.zeros(1, np.int64)
    order = np.argsort(frequent)
    frequent, number = frequent[order], number[order]
    own = np.full(len(frequent), -1)
    leaders = np.lexsort((frequent, -number, frequent != END))[:WORD_CLASSES]
    own[leaders] = np.arange(len(leaders)) + ENDING_CLASSES
    masses = np.full(CLASSES, 0.5)
    masses[ENDING_CLASSES : ENDING_CLASSES + len(leaders)] = number[leaders] + 0.5
    alone = [int(x) for x in frequent[leaders].view(np.int64)]
    for shape, mass in counts.where(~F.col("token").isin(alone)).groupBy("shape").agg(F.sum(F.col("n") + 0.5)).collect():
        masses[shape] += float(mass)
    model = ClassModel(frequent, number, own, np.log10(masses / vocabulary.total), np.zeros((FEATURES * BUCKETS, CLASSES), np.float32))
    parts = texts.rdd.getNumPartitions()
    for update in range(UPDATES if tokens else 0):
        seen, expected = _tree_sum(texts.mapInArrow(_gradient(model, update), "sums binary"), parts)
        model.weights += gradient_step(seen, expected) * (2 if update == 0 else 1)
    return vocabulary, model


def _scorer(model: ClassModel, total: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), NON_SPACE):
                tokens, bounds, shapes = tokens_of(words)
                classes, counts = model.classes_of(tokens, shapes)
                contexts = contexts_of(tokens, bounds)
                gain = np.empty(len(tokens))
                for lo in range(0, len(tokens), _BLOCK):
                    own = classes[lo : lo + _BLOCK]
                    gain[lo : lo + _BLOCK] = model.log_shares(contexts[lo : lo + _BLOCK])[np.arange(len(own)), own] / np.log(10) - model.mass[own]
                known = counts > 0
                base = np.where(known, np.log10((counts + 0.5) / total), 0.0)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                rare = np.bincount(owner[~known], minlength=len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(words.lo, len(rare)), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(known, bounds[:-1], dtype=np.int64)),
                     pa.array(np.add.reduceat(base, bounds[:-1])), pa.array(np.add.reduceat(gain, bounds[:-1])),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)), pa.int32()), pa.array(tokens[~known].view(np.int64)))],
                    ["row", "n_tokens", "n_known", "base", "gain", "rare"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score `docs` by a model of the texts in `training`, a table with the same text column.

    Returns one row per row of `docs`: (id_col, n_tokens, n_known, train_tokens,
    base_score, score).  Tokens are lower-cased words between white space and one
    end token, so null and empty texts have one token.  base_score is the log10
    probability by counts alone, with half a count added for each kind of token
    and for all unseen ones; score is the model's.  Rows that repeat an id, or have none,
    get the score of their own text each.
    """
    vocabulary, model = fit(training.select(F.col(text_col).alias("text")))
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    scored = stored(rows.mapInArrow(_scorer(model, vocabulary.total), f"row {kind}, n_tokens long, n_known long, base double, gain double, rare array<long>")
                    .withColumn("key", F.monotonically_increasing_id()), "scores")
    unseen = float(np.log10(0.5 / vocabulary.total))
    rare = (scored.where(F.size("rare") > 0).select("key", F.explode("rare").alias("token"))
            .groupBy("key", "token").agg(F.count("*").alias("times")))
    found = (rare.join(vocabulary.counts.select("token", "n"), "token")
             .groupBy("key").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10((F.col("n") + 0.5) / vocabulary.total)).alias("found_base")))
    number = F.coalesce("found", F.lit(0))
    base = F.col("base") + F.coalesce("found_base", F.lit(0.0)) + (F.size("rare") - number) * unseen
    return (scored.join(found, "key", "left")
            .select(F.col("row").alias(id_col), "n_tokens", (F.col("n_known") + number).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (base + F.col("gain")).alias("score")))
