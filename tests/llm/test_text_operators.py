"""Operators on texts, each over small rows with nulls, empty texts, repeats and clashing column names."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from apexsets.llm import lm_scoring
from apexsets.llm.bpe import decoder, encoder
from apexsets.llm.decontamination import benchmark_matches
from apexsets.llm.language import language_of, learn_languages
from apexsets.llm.lm_scoring import score_texts
from apexsets.llm.minhash import joining_links, near_duplicates
from apexsets.llm.quality import class_probability, learn_quality
from apexsets.llm.token_files import Codes, read_token_files, tokens_at, write_token_files
from apexsets.llm.toxicity import learn_toxicity, toxicity_of

SCHEMA = "doc_id long, text string, lang string, id long, key string, row int, slice int"


def table(spark, texts, langs=None):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, 0, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def sentence(random, words, n):
    return " ".join(random.choices(words, k=n))


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(1)
    long = sentence(r, [f"word{i}" for i in range(500)], 30_000)
    base = [f"term{i}" for i in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n\t", "one two", "One  TWO", " ".join(base), " ".join(near), " ".join(base[:60]), long, long, "a b c d e", "€ 漢字 <|endoftext|> 😀"]


def test_near_duplicates(spark, odd_texts):
    rows = {r.doc_id: r for r in near_duplicates(table(spark, odd_texts)).collect()}
    assert len(rows) == len(odd_texts)
    assert [rows[i].component_id for i in range(len(odd_texts))] == [0, 1, 2, 3, 3, 5, 5, 7, 8, 8, 10, 11]
    assert [rows[i].n_shingles for i in (0, 1, 2, 3, 5, 10)] == [0, 0, 0, 1, 116, 1]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        own = [r.choice(words) for _ in range(80)]
        for _ in range(12):
            changed = list(own)
            for _ in range(r.randint(0, 4)):
                changed[r.randrange(80)] = r.choice(words)
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(76)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    assert {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()} == dict(enumerate(group))


def test_near_duplicates_at_the_threshold_are_linked(spark):
    texts = []
    for i in range(4000):
        common = " ".join(f"w{i}x{j}" for j in range(64))
        texts += [f"{common} {' '.join(f'{side}{i}x{j}' for j in range(10))}" for side in "ab"]
    found = near_duplicates(table(spark, texts)).where(F.col("component_id") != F.col("doc_id") - F.col("doc_id") % 2)
    assert found.count() == 0


def test_groups_of_near_copies_are_joined_by_few_links():
    common = np.arange(100, dtype=np.uint64)
    sets = [np.append(common, np.uint64(1000 + i)) for i in range(50)] + [common[:40], common[:41], common[50:]]
    assert len(joining_links([f"text {i}" for i in range(len(sets))], sets)) == 50
    links = joining_links([1, 1, 1, 2, 3, 4], [common[:60], common[:40], common, common[:39], common[60:], common[61:]])
    assert sorted(map(sorted, links)) == [[1, 2], [3, 4]]


def test_benchmark_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = table(spark, [None, "", f"x {item.upper()}, y", item.replace("zeta", "other"), "short one here", "short, ONE", "of of of " * 20])
    items = spark.createDataFrame([(7, item), (8, "Short one"), (9, None), (10, "..."), (11, "of " * 12)], "item_id int, text string")
    rows = {r.doc_id: r for r in benchmark_matches(docs, items).collect()}
    assert [(m.item, m.start, m.words) for m in rows[2].matches] == [("7", 1, 10), ("7", 2, 10)]
    assert [(m.item, m.start, m.words) for m in rows[4].matches] == [("8", 0, 2)]
    assert [len(rows[i].matches) for i in (0, 1, 3, 5)] == [0, 0, 0, 1]
    assert rows[0].n_words == 0 and {m.start for m in rows[6].matches} == set(range(51))
    moved = item.replace("eta theta", "eta inserted theta")
    near = benchmark_matches(table(spark, [moved]), items, slack=1).first()
    assert near.matches and not benchmark_matches(table(spark, [moved]), items.where("item_id = 7")).first().matches
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).where(F.size("matches") > 0).count() == 0


def test_encoding_equals_the_library_and_decodes_back(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts, "a" * 5000, "  x   y \n\n z'll 123", "tab\t \t end  "]
    rows = (table(spark, texts).select("doc_id", encoder(path)("text").alias("ids")).select("*", decoder(path)("ids").alias("back")).collect())
    own = Tokenizer.from_file(path)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode(text, add_special_tokens=False).ids and row.back == text


def test_codes_give_every_token():
    r = np.random.default_rng(2)
    for ids in (np.zeros(0), np.zeros(5), r.integers(0, 300, 5000), r.integers(0, 1 << 20, 3000), np.array([(1 << 32) - 1])):
        codes = Codes(*Codes.pack(ids.astype(np.uint32)))
        places = r.permutation(len(ids))
        assert (codes.all() == ids).all() and (codes.at(places) == ids[places]).all()


def test_token_files(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "tokens")
    write_token_files(table(spark, odd_texts).orderBy(F.desc("doc_id")), path, file, end_id=1)
    own, start, ids = Tokenizer.from_file(file), 0, []
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), odd_texts, strict=True):
        wanted = [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(wanted), wanted)
        start, ids = start + len(wanted), ids + wanted
    places = [0, 5, 17, start - 1]
    assert {(r.place, r.token) for r in tokens_at(spark, path, [*places, start]).collect()} == {(p, ids[p]) for p in places}


# Made-up words stand for languages, good and bad prose, and insults.
LANGUAGES = {"aa": ["the", "house", "with", "river"], "bb": ["das", "haus", "mit", "fluss"], "ru": ["дом", "река", "с", "мост"]}


def test_languages(spark):
    r = random.Random(3)
    langs = [list(LANGUAGES)[i % 3] for i in range(90)]
    model = learn_languages(table(spark, [sentence(r, LANGUAGES[x], 30) for x in langs], langs))
    mixed = sentence(r, LANGUAGES["aa"], 40) + " " + sentence(r, LANGUAGES["bb"], 60)
    rows = table(spark, ["the river", "мост", None, "", "12 - €", mixed]).select("doc_id", language_of(model)("text").alias("r")).orderBy("doc_id").collect()
    assert [x.r.lang for x in rows] == ["aa", "ru", "und", "und", "und", "bb"]
    assert [(s.lang, s.first_word, s.words) for s in rows[5].r.spans] == [("aa", 0, 40), ("bb", 40, 60)]
    none = learn_languages(table(spark, [None]))
    assert table(spark, ["the"]).select(language_of(none)("text").alias("r")).first().r.lang == "und"


def test_quality_and_toxicity_on_held_out_rows(spark):
    r = random.Random(5)
    prose = [f"plain{i}" for i in range(200)]
    bad = [i % 4 == 0 for i in range(800)]
    junk = [sentence(r, prose, 40).upper().replace(" ", "!! ") if b else sentence(r, prose, 40) for b in bad]
    rude = [sentence(r, [*prose[:30], "grumbler", "grumbling", "sneaksy"] if b else prose, 60) for b in bad]
    labels = spark.createDataFrame([(i, int(not b), int(b)) for i, b in enumerate(bad)], "doc_id long, quality int, toxic int")
    known, new = labels.where("doc_id < 600"), F.col("doc_id") >= 600
    docs = table(spark, junk)
    score = class_probability(learn_quality(docs, known))("text")
    assert all((x.score >= 0.3) == (not bad[x.doc_id]) for x in docs.where(new).select("doc_id", score.alias("score")).collect())
    docs = table(spark, rude)
    score = toxicity_of(learn_toxicity(docs, known))
    assert all((x.score >= 0.3) == bad[x.doc_id] for x in docs.where(new).select("doc_id", score("text").alias("score")).collect())
    assert all(x.score < 0.3 for x in table(spark, [None, "", "..."]).select(score("text").alias("score")).collect())
    empty = class_probability(learn_quality(docs.limit(0), known.limit(0)))("text")
    assert table(spark, [None, "any"]).select(empty.alias("s")).distinct().count() == 1


def test_language_model_scores(spark, odd_texts):
    import collections
    import math

    r = random.Random(6)
    pairs = [["red", "apple"], ["old", "house"], ["deep", "river"]]
    texts = [*odd_texts, *(" ".join(w for _ in range(20) for w in r.choice(pairs)) for _ in range(300))]
    docs = table(spark, texts)
    training = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 != 1]
    found = {x.doc_id: x for x in score_texts(docs, docs.where(F.col("doc_id").isin(training))).collect()}
    tokens = [[*(w.lower() for w in (t or "").split()), None] for t in texts]
    counts = collections.Counter(w for i in training for w in tokens[i])
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i].base_score == pytest.approx(base)
    held_out = [found[i] for i in range(12, len(texts)) if i not in training]
    assert sum(x.score for x in held_out) > 0.8 * sum(x.base_score for x in held_out)


def test_language_model_learns_from_every_token():
    texts = pa.array([None, "", *(" ".join(f"w{i * j}" for j in range(i)) for i in range(1, 60))])
    tokens, bounds, _ = lm_scoring.tokens_of(next(iter(lm_scoring.words_of(texts, lm_scoring.NON_SPACE))))
    weights = np.zeros((lm_scoring.FEATURES * lm_scoring.BUCKETS, lm_scoring.CLASSES), np.float32)
    model = lm_scoring.ClassModel(np.array([lm_scoring.END]), np.ones(1, int), np.array([-1]), np.zeros(lm_scoring.CLASSES), weights)
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    sums = [np.frombuffer(out["sums"][0].as_buffer(), np.float32) for u in range(lm_scoring.UPDATES) for out in lm_scoring._gradient(model, u)(iter([batch]))]
    seen, expected = sum(sums).reshape(2, *weights.shape).sum(axis=2)
    wanted = np.bincount(lm_scoring.contexts_of(tokens, bounds).ravel(), minlength=len(weights))
    assert (seen == wanted).all() and expected == pytest.approx(wanted, abs=0.001)


def test_language_model_steps_along_the_gradient():
    expected = np.array([1.0, 4.0, 20.0])
    step = lambda change: lm_scoring.gradient_step(expected + change, expected)
    assert step(0.0) == pytest.approx(0) and step(1.0) == pytest.approx(2 * step(0.5)) and step(-1.0) == pytest.approx(-step(1.0))


def test_rows_without_an_id_keep_their_own_score_when_tokens_outgrow_the_table(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_TOKENS", 2)
    texts = ["a b c", "a b d d", "e"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[0])], "doc_id long, text string")
    found = sorted((r.n_tokens, r.n_known) for r in score_texts(docs, docs).collect())
    assert found == [(2, 2), (4, 4), (4, 4), (5, 5)]


def test_large_benchmarks_keep_rows_that_repeat_an_id(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, item), (1, "other words"), (None, item), (None, None), (2, f"x {item} y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", item), ("j", "other words"), ("k", "x w0")], "item_id string, text string")
    rows = lambda **sizes: sorted((str(r.doc_id), r.n_words, sorted(m.item + str(m.start) for m in r.matches)) for r in benchmark_matches(docs, benchmark, **sizes).collect())
    assert rows() == rows(search_bytes=20) and len(rows()) == 5


def test_classifiers_learn_from_tables_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "BAD!! bad bad", "en" if i % 2 else "fr") for i in range(40)], "doc_id long, text string, lang string")
    docs = docs.select("*", *(F.lit("x").alias(c) for c in ("group", "share", "place", "row", "own_group", "rows", "label")))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 2).alias("toxic"), "group", "share", "place", "row")
    scores = docs.select(class_probability(learn_quality(docs, labels))("text").alias("q"), language_of(learn_languages(docs))("text")["lang"].alias("lang"),
                         toxicity_of(learn_toxicity(docs, labels))("text").alias("t"), (F.col("doc_id") % 2 == 1).alias("good"), F.col("lang").alias("own")).collect()
    assert all((r.q > 0.5) == r.good and r.lang == r.own for r in scores)
