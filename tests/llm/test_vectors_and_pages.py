"""Near-duplicate embeddings, links, and main text of pages."""

import numpy as np
import pyarrow as pa

from apexsets.llm.embeddings import estimates, near_embeddings, rotation
from apexsets.llm.graph import connected_components
from apexsets.llm.html_text import blocks_of, fit_labeller, learn_blocks, main_text


def test_estimates_are_unbiased_and_bounded():
    r = np.random.default_rng(1)
    units = r.standard_normal((4000, 64))
    units[1::2] = units[::2] + 0.3 * units[1::2]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rotated = units @ rotation(64, 0)
    factors = np.abs(rotated).sum(axis=1) / 8
    guess, error = estimates(rotated[::2] > 0, factors[::2], rotated[1::2])
    true = (units[::2] * units[1::2]).sum(axis=1)
    assert (np.abs(guess - true) <= error).all() and abs((guess - true).mean()) < 0.01


def test_near_embeddings_match_brute_force(spark):
    r = np.random.default_rng(2)
    centres = r.standard_normal((30, 16))
    vectors = [(centres[i % 30] + r.standard_normal(16) * 0.1 * (i % 3)).tolist() for i in range(400)]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [0.0] * 16, [float("nan")] * 16, [None] * 16
    vectors[9] = [1.0, 2.0]
    labels = [None if i == 10 else i % 2 for i in range(400)]
    rows = [(i, v, l, 1) for i, (v, l) in enumerate(zip(vectors, labels))]
    found = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, block int")).collect()
    good = [i for i in range(400) if i not in (5, 6, 7, 8, 9, 10)]
    units = np.array([np.array(vectors[i], np.float32).astype(float) for i in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (np.array(good)[:, None] % 2 == np.array(good) % 2) & ~np.eye(len(good), dtype=bool)
    component = np.array(good)
    for _ in good:
        component = np.minimum(component, np.where(linked, component, 999).min(axis=1))
    wanted = {i: (0, i) for i in range(400)} | {i: (int(n), int(c)) for i, n, c in zip(good, linked.sum(axis=1), component)}
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == wanted


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (None, 3)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_of_broken_markup():
    page = '<body><p>One &amp; <b>two<br>three<p>four<script>if (a<b) "</p>"</script> <!-- <p>no</p> --> five < six<div class="x y">seven</span>'
    assert [text for _, text in blocks_of(page)] == ["One & two three", "four", "five < six", "seven"]
    assert blocks_of(page)[-1][0][-3:] == ("div", "x", "y") and blocks_of("") == []


def test_main_text_of_unseen_pages(spark):
    # Made-up pages: furniture, then an article of invented prose.
    r = np.random.default_rng(4)
    prose = lambda: " ".join(f"word{i}" for i in r.integers(0, 500, 25))
    pages, wanted = [], []
    for i in range(160):
        parts = [prose() for _ in range(r.integers(1, 6))]
        tag = "article" if i < 120 else "main"
        pages.append(f"<title>{parts[0]}</title><nav><ul><li><a>Home</a></li><li>News</li></ul></nav><div class='sidebar'>{prose()}</div>"
                     f"<{tag}>{''.join(f'<p>{p}</p>' for p in parts)}</{tag}><section class=comments><p>{prose()}</p></section><footer>{prose()}</footer>")
        wanted.append(" ".join(parts))
    docs = spark.createDataFrame([*enumerate(pages), (900, None), (901, "")], "page_id long, html string")
    found = {x.page_id: x.text for x in docs.select("page_id", main_text(learn_blocks(docs.where("page_id < 120")))("html").alias("text")).collect()}
    assert found[900] == found[901] == ""
    assert np.mean([found[i] == wanted[i] for i in range(120, 160)]) >= 0.95


def test_main_text_after_many_other_blocks():
    # Made-up pages: a long menu, then an article of invented prose.
    r = np.random.default_rng(5)
    prose = lambda: " ".join(f"word{i}" for i in r.integers(0, 500, 25))
    pages, wanted = [], []
    for _ in range(140):
        parts = [prose() for _ in range(r.integers(2, 6))]
        pages.append(f"<nav><ul>{'<li>Menu entry' * 70}</ul></nav><article>{''.join(f'<p>{p}</p>' for p in parts)}</article><footer>{prose()}</footer>")
        wanted.append(" ".join(parts))
    extract = main_text(fit_labeller(pages[:120])).func
    assert np.mean([a == b for a, b in zip(extract(pa.array(pages[120:])).to_pylist(), wanted[120:])]) >= 0.95
