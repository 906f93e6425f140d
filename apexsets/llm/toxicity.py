"""Toxicity scores from weak supervision.

1. Voters are found in labelled texts: whole words (a lexicon) and beginnings of
   words (patterns that catch inflected forms) that stand out in toxic texts.
   One more voter says "clean" where all others are silent.
2. A generative label model estimates each voter's accuracy from the votes,
   without labels, by expectation maximisation.  It also measures how far voters
   agree beyond what the true label explains; such groups share their weight.
3. A linear classifier over words and word beginnings learns from the model's
   posterior labels, so that it also weighs signs that no voter covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from apexsets.llm.tables import bounded_sample
from apexsets.llm.words import LETTERS, words_of

TRAINING_ROWS = 10_000
#: Lengths in bytes of the word beginnings that may become patterns.
BEGINNINGS = (4, 5, 6, 7, 8, 10, 12)
TRAINING_STEPS = 600
VOTERS = 300
#: Least share of toxic texts among those with a voter's sign.
VOTER_PRECISION = 0.9
CLASSIFIER_FEATURES = 4_000
SHRINKAGE = 0.02
#: Correlation, given the label, from which two voters count as one sign.
SAME_SIGN = 0.6
_FILTER_BITS = 20


def features_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of texts: first and last text, hashes of words and word beginnings, and the text of each."""
    for words in words_of(texts, LETTERS):
        owner = words.owners()
        hashes, texts_of = [words.hashes], [owner]
        for size in BEGINNINGS:
            long = np.flatnonzero(words.ends - words.starts >= size)
            hashes.append(words.hash_spans(words.starts[long], words.starts[long] + size) + np.uint64(size))
            texts_of.append(owner[long])
        yield words.lo, words.hi, np.concatenate(hashes), np.concatenate(texts_of)


def presence(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; with `chosen`, a sorted array, only its features, as places in it."""
    rows, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64 if chosen is None else np.int64)]
    if chosen is not None:
        low = np.uint64((1 << _FILTER_BITS) - 1)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[chosen & low] = True
    for lo, _, hashes, owner in features_of(texts):
        if chosen is not None:
            near = np.flatnonzero(maybe[hashes & low])
            hashes, owner = hashes[near], owner[near]
            place = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
            there = chosen[place] == hashes
            hashes, owner = place[there], owner[there]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        rows.append(owner[fresh] + lo)
        kinds.append(hashes[fresh])
    return np.concatenate(rows), np.concatenate(kinds)


def label_model(votes: np.ndarray, prior: float, rounds: int = 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of label 1 for each row of `votes` (1, -1 or 0 for no vote), and each voter's accuracy and weight.

    Accuracy is the chance that a vote is right.  Voters count as better than chance.  A voter's weight is its share in a group
    of voters that agree far more than the label explains, such as the forms of one word.
    """
    accuracy, weight = np.full(votes.shape[1], 0.95), np.ones(votes.shape[1])
    fired = np.maximum(np.abs(votes).sum(axis=0), 1)
    base = np.log(prior / (1 - prior))
    toxic, clean = (votes > 0).astype(np.float64), (votes < 0).astype(np.float64)
    for step in range(rounds):
        trust = np.log(accuracy / (1 - accuracy))
        evidence = base + toxic @ (weight * (trust - base)) - clean @ (weight * (trust + base))
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        right = toxic.T @ posterior + clean.T @ (1 - posterior)
        accuracy = np.clip((right + 1) / (fired + 2), 0.55, 0.995)
        if step in (rounds // 3, 2 * rounds // 3):
            sides = np.stack([posterior, 1 - posterior])
            means = sides @ votes / np.maximum(sides.sum(axis=1, keepdims=True), 1e-9)
            rest = votes - posterior[:, None] * means[0] - (1 - posterior)[:, None] * means[1]
            spread = np.maximum(np.sqrt((rest ** 2).sum(axis=0)), 1e-9)
            correlation = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
            weight = 1 / np.maximum((correlation * (correlation > SAME_SIGN)).sum(axis=1), 1)
    return posterior, accuracy, weight


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, kinds = presence(texts, self.features)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(rows, self.weights[kinds], len(texts)), -30, 30)))


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Find voters, weigh them, and train the classifier on their posterior labels.  Repeated texts count once."""
    _, once = np.unique(np.array([hash(t) for t in texts.to_pylist()]), return_index=True)
    once.sort()
    texts, labels = texts.take(pa.array(once)), labels[once]
    rows, kinds = presence(texts)
    names, place = np.unique(kinds, return_inverse=True)
    positive, total = np.bincount(place, labels[rows]), np.bincount(place)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    rate = (positive + share) / (total + 1)
    evidence = positive * np.log(rate / share) + (total - positive) * np.log((1 - rate) / (1 - share))
    # Of so many features, some reach the logarithm of their number by chance.
    picked = np.argsort(-evidence, kind="stable")[:CLASSIFIER_FEATURES]
    picked = np.sort(picked[evidence[picked] > np.log(len(names) + 1)])
    if not len(picked):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(share / (1 - share))))
    number = np.full(len(names), -1)
    number[picked] = np.arange(len(picked))
    kept = number[place] >= 0
    rows, column = rows[kept], number[place[kept]]

    signs = np.flatnonzero(rate[picked] > VOTER_PRECISION)
    signs = signs[np.argsort(-evidence[picked][signs], kind="stable")[:VOTERS]]
    votes = np.zeros((len(labels), len(picked)), np.float32)
    votes[rows, column] = 1
    votes = np.concatenate([votes[:, signs], np.zeros((len(labels), 1), np.float32)], axis=1)
    votes[votes.sum(axis=1) == 0, -1] = -1
    posterior, _, _ = label_model(votes, share)

    weights, bias = np.zeros(len(picked)), float(np.log(share / (1 - share)))
    slope_seen, bias_seen = np.full(len(picked), 1e-3), 1e-3
    for _ in range(TRAINING_STEPS):
        error = posterior - 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weights[column], len(labels)), -30, 30)))
        slope = np.bincount(column, error[rows], len(picked)) - SHRINKAGE * weights
        slope_seen += slope ** 2
        bias_seen += error.sum() ** 2
        weights += slope / np.sqrt(slope_seen)
        bias += error.sum() / np.sqrt(bias_seen)
    return ToxicityModel(names[picked], weights, bias)


def toxicity_of(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from text to a toxicity score between 0 and 1.

    Null and empty texts, and texts without letters, get the score of a text without any sign.
    """
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(score, DoubleType()).asNondeterministic()


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most about `most_rows` of the documents that `labels` marks with 0 or 1."""
    chosen = bounded_sample(labels.where(F.col(label_col).isin(0, 1)), id_col, most_rows).select(id_col, F.col(label_col).alias("label"))
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label").toArrow()
    return fit_toxicity(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float64))
