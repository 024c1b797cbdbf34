"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is read as a chain of leaf blocks: runs of text between the borders of block elements. Each
block has features of its ancestors (tags, words of class, id and role) and of its text. The field
scores each block as article or not and each step from one block to the next; it is trained on
labelled pages by gradient ascent and decoded by Viterbi, for many pages at once.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.page_samples import MARK, sample_pages

#: Elements whose borders end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre search section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
SILENT_TAGS = "script|style|title|noscript|template|textarea|svg|iframe|object|select"
#: A new element of the key ends an open one of the value.
IMPLIED_ENDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "td": "td", "tr": "tr", "option": "option"}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^'\">]|\"[^\"]*\"|'[^']*')*/>|<({SILENT_TAGS})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_BLANK = re.compile(r"[ \t-\r]+")
_ENDS_P = BLOCK_TAGS - {"body", "html", "label", "button", "option", "select", "td", "th", "tr", "li"}


@dataclass
class Block:
    """A leaf block: its text, the marks of its ancestors, and how much of it is linked."""

    text: str
    marks: tuple[str, ...]
    linked: float


@lru_cache(maxsize=20_000)
def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    named = " ".join(m.strip("\"'") for m in _NAMED.findall(attributes)).lower()
    return (f"<{tag}>", *sorted({w for w in re.split(r"[^a-z]+", named) if w}))


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; markup may be broken anywhere."""
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = _BLANK.sub(" ", html.unescape(raw)).strip(" ")
            if text:
                marks = tuple(dict.fromkeys(m for _, own in open_ for m in own))
                blocks.append(Block(text, marks, min(1.0, linked / len(raw))))
            parts.clear()
        linked = 0

    for found in _TOKEN.finditer(page):
        tag = found[3]
        if tag is None:
            piece = found[0]
            if found[1] is None and not (piece[0] == "<" and len(piece) > 1):
                parts.append(piece)
                linked += len(piece) if links else 0
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag == "a":
            links = 0 if found[2] else 1
        if tag in BLOCK_TAGS:
            flush()
        if tag in VOID_TAGS:
            continue
        if found[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
        else:
            ended = IMPLIED_ENDS.get(tag) or ("p" if tag in _ENDS_P else None)
            if tag in _ENDS_P and any(name == "p" for name, _ in open_):
                ended = "p"
            if ended and any(name == ended for name, _ in open_[-4:]):
                at = max(k for k, (name, _) in enumerate(open_) if name == ended)
                if not any(name in ("table", "ul", "ol", "div") for name, _ in open_[at + 1 :]):
                    del open_[at:]
            open_.append((tag, _marks(tag, found[4])))
    flush()
    return blocks


def _text_marks(block: Block) -> list[str]:
    size = len(block.text)
    marks = [f"length {min(size.bit_length(), 9)}", f"linked {round(block.linked * 4)}", "always"]
    if block.text[-1] in ".!?":
        marks.append("sentence end")
    if "©" in block.text:
        marks.append("copyright")
    return marks


@dataclass(frozen=True)
class BlockField:
    """Weights of the trained field: per mark and label, per step between labels, and at the start."""

    names: dict[str, int]
    marks: np.ndarray
    steps: np.ndarray
    start: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), 2))
        for k, block in enumerate(blocks):
            own = [self.names[m] for m in (*block.marks, *_text_marks(block)) if m in self.names]
            out[k] = self.marks[own].sum(axis=0)
        return out

    def decode(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """The likeliest labels (1: article) of the blocks of each page."""
        order = sorted(range(len(pages)), key=lambda k: -len(pages[k]))
        sizes = np.array([len(pages[k]) for k in order], dtype=np.int64)
        if not len(order) or not sizes[0]:
            return [np.zeros(0, dtype=np.int64) for _ in pages]
        at = np.concatenate([[0], np.cumsum(sizes)])
        scores = np.concatenate([self.scores(pages[k]) for k in order])
        back = np.zeros((len(scores), 2), dtype=np.int64)
        last = np.zeros(len(order), dtype=np.int64)
        best = np.zeros((0, 2))
        for step in range(int(sizes[0])):
            active = int(np.searchsorted(-sizes, -step, side="left"))
            rows = at[:active] + step
            if step == 0:
                best = scores[rows] + self.start
            else:
                ended = best[active:]
                last[active : active + len(ended)] = ended.argmax(axis=1)
                paths = best[:active, :, None] + self.steps
                back[rows] = paths.argmax(axis=1)
                best = paths.max(axis=1) + scores[rows]
        last[: len(best)] = best.argmax(axis=1)
        out: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(pages)
        for k, page in enumerate(order):
            labels = np.zeros(sizes[k], dtype=np.int64)
            label = last[k]
            for step in range(int(sizes[k]) - 1, -1, -1):
                labels[step] = label
                label = back[at[k] + step, label]
            out[page] = labels
        return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@lru_cache(maxsize=4)
def train_field(pages: int = 400, rounds: int = 150, decay: float = 1e-3, seed: int = 5) -> BlockField:
    """Fit the field on made-up labelled pages by gradient ascent on the likelihood of their labels."""
    chains = []
    for page in sample_pages(pages, seed):
        blocks = leaf_blocks(page)
        labels = [int(MARK in block.text) for block in blocks]
        for block in blocks:
            block.text = block.text.replace(MARK, "").strip() or "."
        chains.append((blocks, labels))
    seen = Counter(m for blocks, _ in chains for b in blocks for m in {*b.marks, *_text_marks(b)})
    names = {m: k for k, m in enumerate(sorted(m for m, n in seen.items() if n >= 3))}
    longest = max(len(blocks) for blocks, _ in chains)
    inputs = np.zeros((len(chains), longest, len(names)), dtype=np.float32)
    truth = np.zeros((len(chains), longest, 2))
    there = np.zeros((len(chains), longest), dtype=bool)
    for k, (blocks, labels) in enumerate(chains):
        there[k, : len(blocks)] = True
        truth[k, np.arange(len(blocks)), labels] = 1
        for j, block in enumerate(blocks):
            inputs[k, j, [names[m] for m in (*block.marks, *_text_marks(block)) if m in names]] = 1
    flat = inputs.reshape(-1, len(names))
    weights = [np.zeros((len(names), 2)), np.zeros((2, 2)), np.zeros(2)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    true_steps = np.einsum("kti,ktj->ij", truth[:, :-1], truth[:, 1:])
    for count in range(1, rounds + 1):
        marks, steps, start = weights
        scores = (flat @ marks).reshape(len(chains), longest, 2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + start
        for t in range(1, longest):
            new = _log_sum(forward[:, t - 1, :, None] + steps, 1) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], new, forward[:, t - 1])
        total = _log_sum(forward[:, -1], 1)
        expected_steps = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            ahead = steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :]
            chance = np.exp(forward[:, t, :, None] + ahead - total[:, None, None]) * there[:, t + 1, None, None]
            expected_steps += chance.sum(axis=0)
            backward[:, t] = np.where(there[:, t + 1, None], _log_sum(ahead, 2), 0.0)
        chance = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        slopes = [flat.T @ (truth - chance).reshape(-1, 2), true_steps - expected_steps, (truth[:, 0] - chance[:, 0]).sum(axis=0)]
        for k, slope in enumerate(slopes):
            slope = slope / len(chains) - decay * weights[k]
            first, second = (0.9 * moments[k][0] + 0.1 * slope, 0.99 * moments[k][1] + 0.01 * slope**2)
            moments[k] = first, second
            weights[k] = weights[k] + 0.2 * (first / (1 - 0.9**count)) / (np.sqrt(second / (1 - 0.99**count)) + 1e-8)
    return BlockField(names, *weights)


def main_text(field: BlockField | None = None):
    """A column function: HTML to the text of its article, one line per block; empty for NULL or no article."""
    trained = field or train_field()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts: list[str] = []
        for begin in range(0, len(pages), 256):
            blocks = [leaf_blocks(page) if page else [] for page in pages.slice(begin, 256).to_pylist()]
            for own, labels in zip(blocks, trained.decode(blocks)):
                texts.append("\n".join(b.text for b, label in zip(own, labels) if label))
        return pa.array(texts, pa.string())

    return extract


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """All ``pages`` with columns ``text`` (the main text) and ``n_chars`` (its code points) instead of the HTML."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars", html_column.lower())]
    read = pages.select(*kept, main_text()(F.col(html_column).cast("string")).alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
