"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Labelled documents show which words and word stems stand in toxic texts only. The lexicon becomes a
trie; its intersection with the Levenshtein automata of all terms becomes one table of states and
letters, in which all words of many texts are walked at once. A match counts by its context:
several matches close together weigh more, those between quotation marks speak for a quotation.
A logistic model fitted on the labelled documents turns these counts into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.text_arrays import slices

#: Terms shorter than this must match letter by letter; longer ones may have one typing error.
FUZZY_LENGTH = 5
#: Words to either side of a match that make up its context.
WINDOW = 8
#: Grades of terms: those of toxic texts alone, and those that stand in other texts now and then.
STRONG, WEAK = 3, 2
QUOTES = "\"“”„«»"

#: All letters of Unicode stand before this code point.
_LIMIT = 0x40000
_SMALL = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(_LIMIT)] + [0], dtype=np.int32)
#: Letters from here on are looked up in a sorted list of those that terms have.
_TABLE_END = 0x2100
_END = "$"


class TermAutomaton:
    """All words within one typing error of a lexicon's terms, as a table of states and letters.

    A term that ends in ``$`` matches whole words; any other matches every word that starts with it.
    ``verdict`` gives for each state what a word that ends there is: 0 for no match, 1 for a match
    with one error, else the grade of the term that it matches exactly.
    """

    def __init__(self, terms: dict[str, int]):
        self.letters = {letter: k + 1 for k, letter in enumerate(sorted(set("".join(terms)) - {_END}))}
        tries: list[dict] = []
        for errors in (0, 1):
            children: list[dict[int, int]] = [{}]
            ends: dict[int, tuple[str, int]] = {}
            for term, grade in terms.items():
                if (len(term.rstrip(_END)) >= FUZZY_LENGTH) != bool(errors):
                    continue
                node = 0
                for letter in term.rstrip(_END):
                    step = children[node]
                    if self.letters[letter] not in step:
                        step[self.letters[letter]] = len(children)
                        children.append({})
                    node = step[self.letters[letter]]
                if ends.get(node, ("word", 0))[0] == "word":
                    ends[node] = ("word" if term.endswith(_END) else "stem", grade)
            tries.append({"children": children, "ends": ends})
        self._tries = tries
        self._build()

    def _closed(self, items: set[tuple[int, int, int]]) -> frozenset:
        """Add what a letter left out leads to; a matched stem takes all that follows."""
        todo, seen = list(items), set(items)
        while todo:
            trie, node, left = todo.pop()
            if node >= 0 and left:
                for child in self._tries[trie]["children"][node].values():
                    if (more := (trie, child, left - 1)) not in seen:
                        seen.add(more)
                        todo.append(more)
        for trie, node, left in list(seen):
            kind, grade = self._tries[trie]["ends"].get(node, ("", 0))
            if kind == "stem":
                seen.add((trie, -grade, left))
        return frozenset(seen)

    def _after(self, state: frozenset, letter: int) -> frozenset:
        out = set()
        for trie, node, left in state:
            if node < 0:
                out.add((trie, node, left))
                continue
            children = self._tries[trie]["children"][node]
            if letter in children:
                out.add((trie, children[letter], left))
            if left:
                out.add((trie, node, left - 1))
                out.update((trie, child, left - 1) for child in children.values())
        return self._closed(out)

    def _build(self) -> None:
        start = self._closed({(0, 0, 0), (1, 0, 1)})
        numbers, states, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in states:  # grows while new states are found
            row = []
            for letter in range(len(self.letters) + 1):
                after = self._after(state, letter) if state else state
                if after not in numbers:
                    numbers[after] = len(states)
                    states.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.table = np.array(rows, dtype=np.int32)
        self.verdict = np.array([max((self._rank(*item) for item in state), default=0) for state in states], dtype=np.int8)
        self.symbol = np.zeros(_TABLE_END + 1, dtype=np.int32)
        far = [(ord(letter), k) for letter, k in self.letters.items() if ord(letter) >= _TABLE_END]
        self.far = np.array(sorted(far), dtype=np.int32).reshape(-1, 2)
        for letter, k in self.letters.items():
            if ord(letter) < _TABLE_END:
                self.symbol[ord(letter)] = k

    def _rank(self, trie: int, node: int, left: int) -> int:
        grade = -node if node < 0 else self._tries[trie]["ends"].get(node, ("", 0))[1]
        return grade if left == trie else min(grade, 1)

    def _symbols(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of the letters; 0 for those that no term has."""
        symbols = self.symbol[np.minimum(codes, _TABLE_END)]
        if len(self.far):
            beyond = np.flatnonzero(codes >= _TABLE_END)
            at = np.minimum(np.searchsorted(self.far[:, 0], codes[beyond]), len(self.far) - 1)
            symbols[beyond] = np.where(self.far[at, 0] == codes[beyond], self.far[at, 1], 0)
        return symbols

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The verdict on each word of lower-case letter codes."""
        out = np.zeros(len(starts), dtype=np.int8)
        symbols = self._symbols(codes)
        alive, state, step = np.arange(len(starts)), np.ones(len(starts), dtype=np.int32), 0
        while len(alive):
            state = self.table[state, symbols[starts[alive] + step]]
            step += 1
            over = starts[alive] + step >= ends[alive]
            out[alive[over]] = self.verdict[state[over]]
            on = ~over & (state > 0)
            alive, state = alive[on], state[on]
        return out


def letter_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of UTF-8 texts (0 for other characters), code points, and text offsets among them."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int32)
    first = padded[lead]
    second, third = padded[lead + 1] & 0x3F, padded[lead + 2] & 0x3F
    points = np.where(first < 0x80, first, np.where(first < 0xE0, (first & 0x1F) << 6 | second, (first & 0x0F) << 12 | second << 6 | third))
    long = np.flatnonzero(first >= 0xF0)
    points[long] = (first[long] & 0x07) << 18 | second[long] << 12 | third[long] << 6 | padded[lead[long] + 3] & 0x3F
    codes = _SMALL[np.minimum(points, _LIMIT)]
    return codes, points, np.searchsorted(lead, offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon automaton, words that are no misspellings, and weights of the context counts."""

    automaton: TermAutomaton
    ordinary: frozenset[str]
    weights: np.ndarray

    def counts(self, column: pa.Array) -> np.ndarray:
        """Per text: constant, matches of strong terms, of weak ones, misspelled ones, quoted ones, most in one window."""
        out = np.zeros((len(column), len(PRIOR)))
        out[:, 0] = 1.0
        quotes = np.array([ord(q) for q in QUOTES])
        for row, data, offsets in slices(column):
            codes, points, at = letter_codes(data, offsets)
            if not len(codes):
                continue
            inside = codes > 0
            border = np.zeros(len(codes) + 1, dtype=bool)
            border[at] = True
            before, after = np.roll(inside, 1), np.roll(inside, -1)
            starts = np.flatnonzero(inside & (~before | border[:-1]))
            ends = np.flatnonzero(inside & (~after | border[1:])) + 1
            verdict = self.automaton.match(codes, starts, ends)
            hits = np.flatnonzero(verdict)
            if not len(hits):
                continue
            for k in np.flatnonzero(verdict[hits] == 1):
                word = "".join(map(chr, codes[starts[hits[k]] : ends[hits[k]]]))
                if word in self.ordinary:
                    verdict[hits[k]] = 0
            hits = hits[verdict[hits] > 0]
            text = np.searchsorted(at, starts[hits], side="right") - 1
            marks = np.concatenate([[0], np.cumsum(np.isin(points, quotes))])
            low = np.maximum(starts[np.maximum(hits - WINDOW, 0)], at[text])
            high = np.minimum(ends[np.minimum(hits + WINDOW, len(ends) - 1)], at[text + 1])
            quoted = (marks[starts[hits]] > marks[low]) & (marks[high] > marks[ends[hits]])
            near = np.searchsorted(hits, hits + WINDOW, side="right") - np.arange(len(hits))
            near = np.minimum(near, np.searchsorted(text, text, side="right") - np.arange(len(hits)))
            texts = len(offsets) - 1
            graded = [np.bincount(text, weights=(verdict[hits] == g) & ~quoted, minlength=texts) for g in (STRONG, WEAK, 1)]
            cited = np.bincount(text, weights=quoted, minlength=texts)
            dense = np.zeros(texts)
            np.maximum.at(dense, text, np.where(quoted, 0, near))
            out[row : row + texts, 1:] = np.log1p(np.stack([*graded, cited, dense], axis=1))
        return out

    def probability(self, column: pa.Array) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.counts(column) @ self.weights, -700.0, 700.0)))


#: Prior means of the weights, in the order of ``counts``: they hold where labels say nothing.
PRIOR = np.array([-3.0, 4.0, 1.0, 2.0, -0.5, 1.0])


def fit_weights(counts: np.ndarray, labels: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with Gaussian priors around ``PRIOR``."""
    weights = PRIOR.copy()
    for _ in range(50):
        chance = 1.0 / (1.0 + np.exp(-np.clip(counts @ weights, -30, 30)))
        slope = counts.T @ (labels - chance) - strength * (weights - PRIOR)
        curve = (counts * (chance * (1 - chance))[:, None]).T @ counts + strength * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def choose_terms(stems: dict[str, tuple[int, int]], base_rate: float, tried: int) -> dict[str, int]:
    """Stems that mark toxic texts: (toxic, other) contexts of each stem to the grade of each term.

    A stem counts if too many of its contexts are toxic for chance, given their share among all
    contexts and the number of stems tried. With at most 5 % of other contexts it is strong, with
    as many as a third it is weak. Of a family, the longest stem that keeps 95 % of the shortest
    one's toxic contexts is taken; weak stems that overlap strong ones are left out.
    """
    needed = math.log(max(tried, 1) / 0.01) / math.log(1 / min(max(base_rate, 1e-6), 0.9))
    chosen: dict[str, int] = {}
    for grade, most in ((STRONG, 0.05), (WEAK, 0.5)):
        good = {s: n for s, (n, other) in stems.items() if n >= needed and other <= most * n}
        taken = set(chosen)
        for stem in sorted(good, key=lambda s: (len(s), s)):
            if any(stem[:k] in good or stem[:k] in taken for k in range(1, len(stem))) or any(t.startswith(stem) for t in taken):
                continue
            while longer := [s for s in good if len(s) == len(stem) + 1 and s.startswith(stem) and good[s] >= 0.95 * good[stem]]:
                stem = max(longer, key=good.get)
            chosen[stem] = grade
    return chosen


_WORD = re.compile(r"[^\W\d_]+")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, word before it, label) at the first use of each word in each text."""
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = _WORD.findall((text or "").lower())
            first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(first), pa.string()), pa.array(list(first.values()), pa.string()), pa.array([label] * len(first), pa.int32())],
                names=["word", "before", "label"],
            )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 12_000,
    shortest: int = 4,
    longest: int = 12,
) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    A word's evidence is the number of different words that it follows, so a text and its copies
    count once. Without labels of both kinds the lexicon is empty and every text scores low.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text").persist()
    words = (
        sample.mapInArrow(_contexts, "word string, before string, label int").distinct()
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    ).persist()
    size = F.least(F.length("word"), F.lit(longest))
    starts = F.when(size >= shortest, F.transform(F.sequence(F.lit(shortest), size), lambda k: F.substring("word", F.lit(1), k)))
    stems = words.select(
        F.explode(F.concat(F.coalesce(starts, F.array().cast("array<string>")), F.array(F.concat("word", F.lit(_END))))).alias("stem"),
        "toxic", "other",
    )
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    total = stems.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    found = stems.where("toxic >= 4 and other <= 0.5 * toxic").collect()
    rate = (total[0] or 0) / max((total[0] or 0) + (total[1] or 0), 1)
    terms = choose_terms({r["stem"]: (r["toxic"], r["other"]) for r in found}, rate, total[2])
    automaton = TermAutomaton(terms)
    blank = ToxicityModel(automaton, frozenset(), PRIOR)

    @F.arrow_udf("boolean")
    def misspelled(word: pa.Array) -> pa.Array:
        return pa.array(blank.counts(word)[:, 3] > 0)

    ordinary = frozenset(r["word"] for r in words.where("other > 0").where(misspelled("word")).select("word").collect())
    known = ToxicityModel(automaton, ordinary, PRIOR)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, known.counts(batch.column(1)).T)], names=["label", *"abcdef"])

    rows = sample.mapInArrow(counted, "label int, a double, b double, c double, d double, e double, f double").toArrow()
    sample.unpersist()
    words.unpersist()
    if not rows.num_rows:
        return known
    weights = fit_weights(np.stack([rows.column(c).to_numpy() for c in "abcdef"], axis=1), rows.column("label").to_numpy())
    return ToxicityModel(automaton, ordinary, weights)


def toxicity_score(model: ToxicityModel):
    """A column function: text to its probability of being toxic; NULL and empty texts have no match."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.probability(text))

    return score
