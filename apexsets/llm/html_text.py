"""Main text of web pages, by a recurrent network that labels every block.

A page becomes its sequence of text blocks.  Each block has two vectors: one of
the elements around it with their class and id words, one of its own hashed
words.  A bidirectional LSTM reads the whole sequence, so a block is judged in
the context of the document, and says which blocks are main text.

The network learns from a sample of pages whose markup names its parts.  Some
of those names are hidden or exchanged in training, and page furniture with
ordinary prose is mixed in, so that it must weigh place, neighbours and words too.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from apexsets.llm.tables import bounded_sample
from apexsets.llm.words import ALNUM, words_of

TRAINING_PAGES = 500
VARIANTS = 4
EPOCHS = 6
HIDDEN = 16
VECTOR = 24
HASHED = 4096
PAGES_AT_ONCE = 256
#: Most pages in a training step, and most blocks with padding unless one page has more.
STEP_PAGES = 32
STEP_BLOCKS = STEP_PAGES * 70

#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never page text.
HIDDEN_CONTENT = frozenset("script style template noscript svg math canvas object".split())
#: Elements that a new one of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
MAIN_PARTS = frozenset("article main content post entry story body-text".split())
OTHER_PARTS = frozenset("""head title nav header footer aside form button select menu dialog ad ads advert advertisement banner sidebar side comment comments
    respond cookie cookies notice consent popup modal promo share social related recommended subscribe newsletter breadcrumb breadcrumbs pagination widget
    disclaimer login signup toolbar sponsor sponsored""".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z0-9]+")

Block = tuple[tuple[str, ...], str]


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, each with the names of the parts around it.

    Character references are decoded and white space becomes single spaces.
    Comments, scripts, styles and unclosed or stray tags are dealt with as browsers do, roughly.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []

    def end_block() -> None:
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                blocks.append((tuple(n for _, names in stack for n in names), line))
            text.clear()

    at = 0
    while found := _TOKEN.match(page, at):
        at = found.end()
        close, name, rest = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            if not found[0].startswith(("<!", "<?")):
                text.append(found[0])
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            text.append(" ")
        if close:
            if any(name == n for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in HIDDEN_CONTENT:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in SELF_ENDING and (same := [k for k, (n, _) in enumerate(stack) if n == name or n in ("ul", "ol", "table", "div", "article")]) and stack[same[-1]][0] == name:
                del stack[same[-1] :]
            if name not in INLINE:
                named = " ".join(x for m in _NAMES.finditer(rest) for x in m.groups() if x).lower()
                stack.append((name, (name, *_WORD.findall(named))))
            else:
                stack.append((name, ()))
    end_block()
    return blocks


@lru_cache(maxsize=1)
def _vectors() -> np.ndarray:
    table = np.random.default_rng(5).standard_normal((HASHED, VECTOR)) / VECTOR ** 0.5
    return table.astype(np.float32) * 3


def inputs_of(blocks: list[Block]) -> np.ndarray:
    """Each block's path vector, word vector and length."""
    vectors = _vectors()
    number = {n: zlib.crc32(n.encode()) % HASHED for n in {n for path, _ in blocks for n in path}}
    paths = np.stack([vectors[[number[n] for n in path]].mean(axis=0) * 3 if path else np.zeros(VECTOR, np.float32) for path, _ in blocks])
    words, sizes = [], []
    for part in words_of(pa.array([text for _, text in blocks]), ALNUM):
        sums = np.concatenate([np.zeros((1, VECTOR)), np.cumsum(vectors[(part.hashes % np.uint64(HASHED)).astype(np.int64)], axis=0, dtype=np.float64)])
        words.append((sums[part.first[1:]] - sums[part.first[:-1]]) / np.maximum(part.counts, 1)[:, None])
        sizes.append(part.counts)
    return np.concatenate([paths, np.concatenate(words), np.log1p(np.concatenate(sizes))[:, None] / 3], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction of the LSTM over (place, page, input); states stand still beyond a page's end."""
    state, cell = (np.zeros((x.shape[1], HIDDEN), np.float32) for _ in range(2))
    out, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        seen = np.concatenate([x[t], state, np.ones((len(state), 1), np.float32)], axis=1)
        gates = seen @ weights
        let = _sigmoid(gates[:, : 3 * HIDDEN])
        taken, kept, shown, new = let[:, :HIDDEN], let[:, HIDDEN : 2 * HIDDEN], let[:, 2 * HIDDEN :], np.tanh(gates[:, 3 * HIDDEN :])
        before, on = cell, mask[t][:, None]
        inner = np.tanh(kept * cell + taken * new)
        cell = np.where(on, kept * cell + taken * new, cell)
        state = np.where(on, shown * inner, state)
        out[t] = state
        steps.append((seen, taken, kept, shown, new, before, inner, on))
    return out, steps


def _unread(error: np.ndarray, steps: list, weights: np.ndarray) -> np.ndarray:
    """The gradient of one direction's weights, from the gradient of its outputs."""
    slope = np.zeros_like(weights)
    state_error = cell_error = np.zeros(error.shape[1:], np.float32)
    for t in range(len(steps) - 1, -1, -1):
        seen, taken, kept, shown, new, before, inner, on = steps[t]
        whole = error[t] + state_error
        own = np.where(on, whole, 0)
        cell_own = np.where(on, cell_error, 0) + own * shown * (1 - inner ** 2)
        gates = np.concatenate([cell_own * new * taken * (1 - taken), cell_own * before * kept * (1 - kept), own * inner * shown * (1 - shown), cell_own * taken * (1 - new ** 2)], axis=1)
        slope += seen.T @ gates
        state_error = np.where(on, gates @ weights[-HIDDEN - 1 : -1].T, whole)
        cell_error = np.where(on, cell_own * kept, cell_error)
    return slope


@dataclass
class BlockLabeller:
    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs and mask of several pages, and each page's places in reverse order."""
        lengths = np.array([len(p) for p in pages])
        place = np.arange(lengths.max())[:, None]
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k] = page
        return x, place < lengths, np.where(place < lengths, lengths - 1 - place, place)

    def chances(self, x: np.ndarray, mask: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        own = np.arange(x.shape[1])
        there, steps = _read(x, mask, self.forward)
        back, back_steps = _read(x[turned, own], mask, self.backward)
        both = np.concatenate([there, back[turned, own], np.ones((*mask.shape, 1), np.float32)], axis=2)
        return _sigmoid(both @ self.output), both, steps, back_steps


def known_part(path: tuple[str, ...]) -> bool:
    """Whether the names around a block say that it is main text."""
    return not OTHER_PARTS.intersection(path) and bool(MAIN_PARTS.intersection(path))


def _steps_of(order: list[int], lengths: list[int]) -> list[list[int]]:
    """Cut `order` into training steps of bounded size, with fewer pages where they are long."""
    steps: list[list[int]] = [[]]
    longest = 0
    for i in order:
        longest = max(longest, lengths[i])
        if steps[-1] and (len(steps[-1]) == STEP_PAGES or (len(steps[-1]) + 1) * longest > STEP_BLOCKS):
            steps.append([])
            longest = lengths[i]
        steps[-1].append(i)
    return steps


def fit_labeller(pages: list[str]) -> BlockLabeller:
    """Train on pages that name their main part.  Without any, every block counts as main text."""
    random = np.random.default_rng(3)
    parsed = [blocks_of(page) for page in pages]
    parsed = [p for p in parsed if any(known_part(path) for path, _ in p)]
    prose = [text for p in parsed for path, text in p if known_part(path)]
    main, other = sorted(MAIN_PARTS), sorted(OTHER_PARTS - {"head", "title"})
    examples = []
    for _ in range(VARIANTS):
        for page in parsed:
            rows = [(path, text, known_part(path)) for path, text in page]
            for _ in range(random.integers(0, 4)):
                at = random.integers(0, len(rows) + 1)
                kind, inside = other[random.integers(len(other))], at < len(rows) and rows[at][2] and random.random() < 0.3
                path = (*(rows[at][0] if inside else ("html", "body")), *(("div",) if random.random() < 0.5 else ()), kind, "p")
                rows[at:at] = [(path, prose[random.integers(len(prose))], False)] * random.integers(1, 4)
            swap = main[random.integers(len(main))]
            hide = random.random() < 0.1
            named = [(tuple(swap if n in MAIN_PARTS else n for n in path if not (hide and n in MAIN_PARTS)), text) for path, text, _ in rows]
            examples.append((inputs_of(named), np.array([y for *_, y in rows], np.float32)))
    width = 2 * VECTOR + 1
    shape = (width + HIDDEN + 1, 4 * HIDDEN)
    model = BlockLabeller(*(random.standard_normal(shape).astype(np.float32) * 0.15 for _ in range(2)), np.zeros(2 * HIDDEN + 1, np.float32))
    if not examples:
        model.output[-1] = 5
        return model
    weights = [model.forward, model.backward, model.output]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = sorted(random.permutation(len(examples)), key=lambda i: len(examples[i][1]) // 4)
        batches = _steps_of(order, [len(y) for _, y in examples])
        for k in random.permutation(len(batches)):
            some = [examples[i] for i in batches[k]]
            x, mask, turned = model.padded([e[0] for e in some])
            wanted = np.zeros(mask.shape, np.float32)
            for j, (_, y) in enumerate(some):
                wanted[: len(y), j] = y
            chance, both, steps, back_steps = model.chances(x, mask, turned)
            error = np.where(mask, chance - wanted, 0) / mask.sum()
            inner = error[:, :, None] * model.output[:-1]
            slopes = [_unread(inner[:, :, :HIDDEN], steps, model.forward), _unread(inner[:, :, HIDDEN:][turned, np.arange(len(some))], back_steps, model.backward),
                      np.einsum("tp,tpk->k", error, both)]
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                w -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_text(model: BlockLabeller) -> Callable[[Column | str], Column]:
    """A column function from a page's HTML to its main text: the chosen blocks, joined by single spaces.

    Null and empty pages, and pages without main text, give an empty string.
    """
    def extract(pages: pa.Array) -> pa.Array:
        parsed = [blocks_of(page.as_py() or "") for page in pages]
        out = [""] * len(parsed)
        full = sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i]))
        for lo in range(0, len(full), PAGES_AT_ONCE):
            some = full[lo : lo + PAGES_AT_ONCE]
            inputs = inputs_of([block for i in some for block in parsed[i]])
            chance, *_ = model.chances(*model.padded(np.split(inputs, np.cumsum([len(parsed[i]) for i in some])[:-1])))
            for k, i in enumerate(some):
                out[i] = " ".join(text for (_, text), p in zip(parsed[i], chance[:, k]) if p >= 0.5)
        return pa.array(out, pa.string())

    extract.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return arrow_udf(extract, StringType()).asNondeterministic()


def learn_blocks(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most_rows: int = TRAINING_PAGES) -> BlockLabeller:
    """Fit on at most about `most_rows` pages."""
    sample = bounded_sample(pages.where(F.col(html_col).isNotNull()), id_col, most_rows).select(id_col, F.col(html_col).alias("html")).orderBy(id_col)
    return fit_labeller([row["html"] for row in sample.toArrow().to_pylist()])
