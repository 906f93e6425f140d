"""Language identification for texts that may mix languages.

Every word gets a score for each learned language from its byte trigrams.  The
Unicode range of its first character narrows the candidates to the languages
that use that script.  Viterbi's algorithm then labels the words of a text so
that a change of language costs a fixed penalty; runs of one label are spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from apexsets.llm.tables import bounded_sample, fitted
from apexsets.llm.words import LETTERS, Words, words_of

UNDETERMINED = "und"
TRAINING_ROWS = 8_000
BUCKETS = 1 << 16
#: What a change of language costs, in nats.
SWITCH_PENALTY = 20.0
#: A word's evidence for one language against another counts up to this many nats.
WORD_EVIDENCE = 6.0
#: A language is a candidate for a script that at least this share of its words uses.
SCRIPT_SHARE = 0.01
#: Scripts by the first two UTF-8 bytes of their characters: the last pair of each range.
SCRIPTS = (("Latin", 0xCA80), ("other", 0xCDB0), ("Greek", 0xCFBF), ("Cyrillic", 0xD4AF), ("Armenian", 0xD68F), ("Hebrew", 0xD7BF),
           ("Arabic", 0xDBBF), ("other", 0xE0A3), ("Devanagari", 0xE0A5), ("Indic", 0xE0B7), ("Thai", 0xE0B9), ("other", 0xE380),
           ("Kana", 0xE383), ("Han", 0xE9BF), ("other", 0xEAAF), ("Hangul", 0xED9E), ("other", 0xFFFF))
_SCRIPT_ENDS = np.array([end for _, end in SCRIPTS])

RESULT = StructType([
    StructField("lang", StringType()), StructField("score", DoubleType()),
    StructField("spans", ArrayType(StructType([StructField("lang", StringType()), StructField("first_word", IntegerType()), StructField("words", IntegerType())])))])

_ARROW_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                           ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])))])


def scripts_of(words: Words) -> np.ndarray:
    """The script number of each word's first character."""
    pair = words.text[words.starts].astype(np.int64) << 8 | np.append(words.text, 0)[words.starts + 1]
    return np.searchsorted(_SCRIPT_ENDS, np.where(pair < 0x8000, 0, pair))


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams of each word with one byte on either side, and their words."""
    lo, hi = np.maximum(words.starts - 1, 0), np.minimum(words.ends + 1, len(words.text))
    wide = Words(words.lo, words.hi, words.first, lo, hi, words.text, words.prefix)
    hashes, word = wide.grams(3)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), word


@dataclass
class LanguageModel:
    languages: list[str]
    evidence: np.ndarray  # trigram bucket x language, log probabilities less their mean
    script_allowed: np.ndarray  # script x language

    def word_scores(self, words: Words) -> np.ndarray:
        buckets, word = trigrams(words)
        sums = np.stack([np.bincount(word, self.evidence[:, k][buckets], len(words.starts)) for k in range(len(self.languages))], axis=1)
        sums = np.maximum(sums - sums.max(axis=1, keepdims=True), -WORD_EVIDENCE) if len(sums) else sums
        allowed = self.script_allowed[scripts_of(words)]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), sums, -2 * WORD_EVIDENCE)


def fit_language_model(texts: pa.Array, langs: pa.Array) -> LanguageModel:
    """Learn from whole texts in known languages."""
    names = sorted(set(langs.to_pylist())) or [UNDETERMINED]
    number = np.array([names.index(x) for x in langs.to_pylist()], np.int64)
    counts, scripts = np.zeros((len(names), BUCKETS)), np.zeros((len(names), len(SCRIPTS)))
    for words in words_of(texts, LETTERS):
        buckets, word = trigrams(words)
        own = number[words.lo : words.hi][words.owners()]
        counts += np.bincount(own[word] * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
        scripts += np.bincount(own * len(SCRIPTS) + scripts_of(words), minlength=scripts.size).reshape(scripts.shape)
    logs = np.log((counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)).T
    return LanguageModel(names, logs - logs.mean(axis=1, keepdims=True),
                         (scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T >= SCRIPT_SHARE)


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the items of each text, where text i has items first[i] to first[i+1].

    Texts in which no stretch gains half the penalty by another label than the
    best overall keep that label throughout: no path with changes can beat it.
    The rest go through the recurrence together, place by place.
    """
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    labels = np.zeros(len(scores), np.int64)
    if not len(full):
        return labels
    owner = np.repeat(np.arange(len(full)), counts[full])
    totals = np.add.reduceat(scores, first[:-1][full], axis=0)
    top = totals.argmax(axis=1)
    labels[:] = top[owner]
    gain = np.cumsum(scores - scores[np.arange(len(scores)), labels][:, None], axis=0)
    gain = np.concatenate([np.zeros((1, gain.shape[1])), gain])
    # A step down between texts, larger than any gain, starts the running minimum afresh.
    step = np.ptp(gain) + 1.0
    before, after = gain[:-1] - step * owner[:, None], gain[1:] - step * owner[:, None]
    stretch = (after - np.minimum.accumulate(before, axis=0)).max(axis=1)
    mixed = full[np.maximum.reduceat(stretch, first[:-1][full]) > penalty / 2]
    mixed = mixed[np.argsort(-counts[mixed], kind="stable")]
    starts, lengths = first[:-1][mixed], counts[mixed]
    if not len(mixed):
        return labels
    longest = lengths[0]
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    came_from = np.zeros(scores.shape, np.int16)
    value = np.zeros((len(mixed), scores.shape[1]))
    stay = np.arange(scores.shape[1])
    for t in range(longest):
        k = active[t]
        own = value[:k]
        best = own.argmax(axis=1)
        jump = own[np.arange(k), best][:, None] - penalty
        change = jump > own
        came_from[starts[:k] + t] = np.where(change, best[:, None], stay)
        value[:k] = np.where(change, jump, own) + scores[starts[:k] + t]
    label = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        labels[starts[:k] + t] = label[:k]
        label[:k] = came_from[starts[:k] + t, label[:k]]
    return labels


def language_of(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function from text to (lang, score, spans).

    `lang` is the language of most letters, `score` its share of them, and each
    span says which words, counted from 0, are in one language.  A null text, or
    one without letters, is `und` with score 0 and no spans.  Ties go to the
    language that sorts first.
    A model that learned no language calls every text `und`.
    """
    names = pa.array([*model.languages, UNDETERMINED])

    def label(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], _ARROW_RESULT)]
        for words in words_of(texts, LETTERS):
            n, counts, owner = words.hi - words.lo, words.counts, words.owners()
            labels = best_labels(model.word_scores(words), words.first, SWITCH_PENALTY)
            letters = np.bincount(owner * len(names) + labels, words.ends - words.starts, n * len(names)).reshape(n, len(names))
            top = np.where(counts > 0, letters.argmax(axis=1), len(names) - 1)
            ascii_letters = np.bincount(owner, words.text[words.starts] < 0x80, n)
            for i in np.flatnonzero((counts > 0) & (ascii_letters == 0)):
                if not any(map(str.isalpha, texts[words.lo + int(i)].as_py())):
                    top[i], counts[i] = len(names) - 1, 0
            known = counts[owner] > 0
            owner, labels, place = owner[known], labels[known], (np.arange(len(owner)) - words.first[:-1][owner])[known]
            heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1]))) if len(owner) else owner
            spans = pa.StructArray.from_arrays([names.take(pa.array(labels[heads])), pa.array(place[heads], pa.int32()),
                                                pa.array(np.diff(np.append(heads, len(owner))), pa.int32())], ["lang", "first_word", "words"])
            score = np.where((counts > 0) & (model.languages != [UNDETERMINED]), letters[np.arange(n), np.minimum(top, len(names) - 1)] / np.maximum(letters.sum(axis=1), 1), 0.0)
            bounds = pa.array(np.searchsorted(owner[heads], np.arange(n + 1)), pa.int32())
            parts.append(pa.StructArray.from_arrays([names.take(pa.array(top)), pa.array(score), pa.ListArray.from_arrays(bounds, spans)], ["lang", "score", "spans"]))
        return pa.concat_arrays(parts)

    label.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(label, RESULT).asNondeterministic()


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most about `most_rows` of the rows with a text and a language, spread evenly over the languages."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sample = bounded_sample(known, id_col, most_rows, by=lang_col).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return fitted(sample, lambda rows: fit_language_model(rows["text"].combine_chunks(), rows["lang"].combine_chunks()))
