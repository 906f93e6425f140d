"""Collocations, filter audits and packing against plain definitions, over small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import numpy as np
import pytest
from apexsets.llm.collocations import DENSE_RANKS, TILE, collocations, count_hashed, count_ranked, packed
from apexsets.llm.filter_audit import DOCUMENT_AUDIT_SQL, audit_filters, text_failures
from apexsets.llm.packing import has_long_run, layout, pack_documents
from compare import diff, duck_rows, spark_rows
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, count long, hash string, word int, part int, rows int, id string"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, rows):
    """Documents (id, text, language) with extra columns whose names operators use inside."""
    return spark.createDataFrame([(*row, 1, "x", 2, 3, 4, "y") for row in rows], SCHEMA)


def phrases_by_definition(rows, least, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(TO_LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        found = []
        for phrase, a in c.items():
            longer = [b for other, b in c.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if a >= least and len(phrase) > 1 and not any(b >= least and 100 * b >= 50 * a for b in longer):
                score, k = min((1000000 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), c[phrase[:k]], c[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("ranked", [1 << 20, 12, 1])
def test_collocations_match_their_definition(spark, ranked):
    r = random.Random(3)
    words = [*(f"w{i}" for i in range(12)), "ÉTÉ", "New", "york", "a\x00b"]
    text = lambda: "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(60))
    rows = [(i, text(), r.choice(["en", "en", "en", "fr", None, "und"])) for i in range(60)]
    rows += [(None, None, "en"), (1, "", None), (2, " ,. \t", "de"), (3, "same same same same", "en"), (3, "same same same same", "en")]
    got = collocations(table(spark, rows), least_count=5, top=40, ranked=ranked)
    assert sorted(map(tuple, got.collect())) == phrases_by_definition(rows, 5, 40)


def test_no_documents_have_no_collocations(spark):
    assert collocations(table(spark, [(1, None, "en")]).limit(0)).count() == 0
    assert collocations(table(spark, [(1, None, "en"), (2, " ", None)])).count() == 0


def test_full_and_sparse_tiles_count_the_same():
    r = np.random.default_rng(5)
    left = np.concatenate([r.integers(0, 300, 200_000), r.integers(0, DENSE_RANKS * 3, 5000), [0, 1 << 20]])
    right = np.concatenate([r.integers(0, TILE, 200_000), r.integers(0, DENSE_RANKS * 3, 5000), [1 << 20, 0]])
    found = [row for columns in count_ranked(packed(left, right)) for row in zip(*(c.tolist() for c in columns))]
    assert len(found) == len({pair[:2] for pair in found})
    assert {(a, b): n for a, b, n in found} == Counter(zip(left.tolist(), right.tolist()))
    left, right = r.integers(-4, 4, 1000), r.integers(-4, 0, 1000)
    assert {(a, b): n for a, b, n in zip(*(c.tolist() for c in count_hashed(left, right)))} == Counter(zip(left.tolist(), right.tolist()))


def odd_documents():
    r = random.Random(8)
    texts = [None, "", " ", "\t\n", "ABC", "a $ b", " ".join(f"w{i}" for i in range(300)), "one two " * 150, "Word " * 250, "É" * 10 + "AB"]
    texts += [" ".join(r.choices("alpha beta gamma Delta %".split(), k=r.randint(0, 400))) for _ in range(20)]
    return [(i, texts[r.randrange(len(texts))], r.choice(["en", "fr", "", None])) for i in range(200)]


def test_filter_audit_matches_its_sql(spark):
    docs = table(spark, odd_documents())
    labels = spark.createDataFrame([(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 250, 2)] + [(7, None, None)], "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    documents, marks = docs.select("doc_id", "text", "lang").toArrow(), labels.toArrow()
    con.register("documents", documents)
    con.register("labels", marks)
    got, want = spark_rows(audit_filters(docs, labels, text_failures(F.col("text")), "E")), duck_rows(con, DOCUMENT_AUDIT_SQL)
    assert got == want, diff(got, want)
    assert audit_filters(docs.limit(0), labels, text_failures(F.col("text")), "E").count() == 0


def test_filter_audit_counts_rows_that_repeat_an_id(spark):
    rows = [(1, "x", "en"), (1, "x", "en"), (2, "x", "en"), (None, "x", "en"), (3, "$", "en"), (4, "$", "en")]
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int")
    found = {(r.filter_order, r.step): r for r in audit_filters(table(spark, rows), labels, {"D": F.col("text").contains("$")}, "E").collect()}
    assert [(r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in (found["DE", 1], found["DE", 2], found["ED", 1])] == [
        (4, 2, 0, 1, 0, 1, 3), (3, 1, 1, 1, 1, 0, 3), (4, 2, 0, 1, 1, 1, 3)]
    assert {order for order, _ in found} == {"".join(p) for p in permutations("DE")}


@pytest.mark.parametrize("lengths", [[1], [2048], [2047], [1] * 5000, [1500] * 700, [700, 648] * 300 + [5000], "mixed"])
def test_layout_uses_every_token_once_and_needs_no_padding(lengths):
    lengths = np.array(np.random.default_rng(1).integers(1, 6000, 3000) if lengths == "mixed" else lengths)
    document, start, length, sequence, offset = layout(lengths, 2048)
    assert (np.bincount(document, length) == lengths).all() and (length > 0).all()
    same = document[1:] == document[:-1]
    assert (start[1:][same] == (start + length)[:-1][same]).all() and (start[1:][~same] == 0).all() and start[0] == 0
    sizes = np.bincount(sequence, length).astype(int)
    assert set(sizes) <= {1 << k for k in range(12)} and (sizes < 2048).sum() <= 11
    order = np.lexsort((offset, sequence))
    ends, begins = (offset + length)[order], offset[order]
    first = np.diff(sequence[order], prepend=-1) != 0
    assert (begins[first] == 0).all() and (begins[1:][~first[1:]] == ends[:-1][~first[1:]]).all()


def test_few_documents_are_cut_without_need():
    lengths = np.random.default_rng(2).integers(1, 1500, 8000)
    cuts = len(layout(lengths, 2048)[0]) - len(lengths)
    assert cuts < lengths.sum() / 2048 / 4


@pytest.mark.parametrize("block", [300, 1 << 23])
def test_packed_pieces_hold_the_ids_of_the_tokenizers_library(spark, block):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b \n\n c ", "<|endoftext|> x<|endoftext|>", "漢字 😀 it's 42nd   x\x1c y", "word " * 3000, "ab" * 3000, " " * 5000 + "x", "same", "same"]
    rows = [(i if i else None, t, "en") for i, t in enumerate(texts)] + [(9, "again", None)]
    got = pack_documents(table(spark, rows).coalesce(1), path, end_id=1, block_tokens=block).collect()
    library = Tokenizer.from_file(path)
    library.no_truncation()
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids + [1])) for i, t, _ in rows)
    found, own = Counter(), []
    for piece in got:
        ids = np.frombuffer(piece.ids, np.uint32).tolist()
        assert len(ids) == piece.length and piece.start == len(own)
        own += ids
        if len(own) == piece.doc_tokens:
            found[piece.doc_id, tuple(own)] += 1
            own = []
    assert found == expected and not own
    sizes = Counter()
    for piece in got:
        sizes[piece.sequence_id] += piece.length
    assert all(n & (n - 1) == 0 and n <= 2048 for n in sizes.values())


def test_packing_an_empty_table_and_odd_windows(spark):
    docs = table(spark, [(1, "x", None)])
    assert pack_documents(docs.limit(0), "unused", end_id=1).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, "unused", end_id=1, window=1000)


def test_long_runs_are_found():
    assert has_long_run("a b " + "x" * 2000) and has_long_run(" " * 2500) and not has_long_run("word " * 2000)
