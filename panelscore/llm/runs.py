"""Stretches of a text that repeat with a fixed period, such as one line over and over.

A run is a stretch of words with a smallest period that its neighbours do not keep up. Every run holds
a Lyndon word (one smaller than all its own endings) as long as its period, under the usual or the
reversed order of the words, so the longest Lyndon word at each place gives all candidates. Each one
is extended to both sides by the longest common extension (LCE) of two places, which is the depth of
the lowest common ancestor (LCA) of two leaves in the suffix tree of the text or of its reversal. The
trees are built by Ukkonen's algorithm; a table of minima over an Euler tour gives any ancestor's
depth in constant time.

A run of at least ``shortest`` words repeats some sequence of half that length in every part of it,
so trees are only built over stretches in which every word lies in such a repeated sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.llm.tokenizing import text_slices


class SuffixTree:
    """The suffix tree of a sequence of numbers from 0 on, with constant-time LCE queries."""

    def __init__(self, sequence: list[int]):
        self.length = len(sequence)
        text = [*sequence, -1]  # ends every suffix at a leaf, and is smaller than all numbers
        self._build(text)
        leaves, between = self._tour(self._letter)
        self.rank = np.argsort(leaves)
        self._minima = [np.array(between)]
        while (reach := 1 << (len(self._minima) - 1)) * 2 <= len(text):
            row = self._minima[-1]
            self._minima.append(np.minimum(row[:-reach], row[reach:]))

    def mirrored_rank(self) -> np.ndarray:
        """The ranks of all suffixes when larger numbers come first; the end of the text still is the smallest."""
        return np.argsort(self._tour(np.where(self._letter > 0, self._letter.max() + 1 - self._letter, 0))[0])

    def _build(self, text: list[int]) -> None:
        """Ukkonen's algorithm: add one number at a time to all suffixes that are still open."""
        size, base = len(text), max(text) + 2
        begin, end, link, edges = [0], [0], [0], {}
        node = edge = covered = open_suffixes = 0
        for at, letter in enumerate(text):
            open_suffixes += 1
            last = 0
            while open_suffixes:
                if not covered:
                    edge = at
                key = node * base + text[edge] + 1
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    begin.append(at)
                    end.append(size)
                    link.append(0)
                    if last:
                        link[last] = node
                    last = node
                else:
                    span = min(end[child], at + 1) - begin[child]
                    if covered >= span:
                        edge, covered, node = edge + span, covered - span, child
                        continue
                    middle = begin[child] + covered
                    if text[middle] == letter:
                        covered += 1
                        if last:
                            link[last] = node
                        break
                    split = len(begin)
                    begin += [begin[child], at]
                    end += [middle, size]
                    link += [0, 0]
                    edges[key] = split
                    edges[split * base + letter + 1] = split + 1
                    edges[split * base + text[middle] + 1] = child
                    begin[child] = middle
                    if last:
                        link[last] = split
                    last = split
                open_suffixes -= 1
                if not node and covered:
                    covered, edge = covered - 1, at - open_suffixes + 1
                elif node:
                    node = link[node]
        self._begin, self._end = begin, end
        keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
        nodes = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))
        self._parent, self._letter, self._child = keys // base, keys % base, nodes

    def _tour(self, letter: np.ndarray) -> tuple[list[int], list[int]]:
        """The suffixes at the leaves in the order of the edges' letters, and the shallowest node before each on the tour."""
        order = np.lexsort([-letter, self._parent])
        children = self._child[order].tolist()
        first = np.searchsorted(self._parent[order], np.arange(len(self._begin) + 1)).tolist()
        begin, end, size = self._begin, self._end, self.length + 1
        leaves, between, lowest, stack = [], [], size, [(0, 0)]
        while stack:
            node, above = stack.pop()
            if node < 0:  # back at a node on the tour
                lowest = min(lowest, above)
                continue
            depth = above + end[node] - begin[node]
            own = children[first[node] : first[node + 1]]
            if own:
                for child in own[:-1]:
                    stack += [(child, depth), (-1, depth)]
                stack.append((own[-1], depth))
            else:
                leaves.append(size - depth)
                between.append(lowest)
                lowest = size
        return leaves, between

    def extension(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes from each two different places have in common."""
        low, high = np.minimum(self.rank[one], self.rank[other]) + 1, np.maximum(self.rank[one], self.rank[other])
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self._minima[k][low[own]], self._minima[k][high[own] - (1 << int(k)) + 1])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every place but the last, the next one with a smaller rank: where its longest Lyndon word ends."""
    values = rank.tolist()
    out, stack = [0] * len(values), []
    for at, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            out[stack.pop()] = at
        stack.append(at)
    return np.array(out[:-1], dtype=np.int64)


def find_runs(sequence: np.ndarray, shortest: int = 2) -> np.ndarray:
    """(start, length, period) of every run of at least ``shortest`` numbers and two periods, in that order."""
    length = len(sequence)
    if length < 2:
        return np.zeros((0, 3), dtype=np.int64)
    numbers = np.unique(sequence, return_inverse=True)[1]
    forward, backward = SuffixTree(numbers.tolist()), SuffixTree(numbers[::-1].tolist())
    found = []
    for rank in (forward.rank, forward.mirrored_rank()):
        start, stop = np.arange(length), _next_smaller(rank)
        inside = stop < length
        start, stop = start[inside], stop[inside]
        right = stop + forward.extension(start, stop)
        before = np.flatnonzero(start > 0)
        left = start.copy()
        left[before] -= backward.extension(length - start[before], length - stop[before])
        found.append(np.stack([left, right - left, stop - start], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(shortest, 2 * runs[:, 2])]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def repeated_stretches(sequence: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The longest stretches in which every place lies in a sequence of ``width`` numbers that occurs twice."""
    places = len(sequence) - width + 1
    if places < 2:
        return []
    windows = np.zeros(places, dtype=np.int64)
    for k in range(width):  # names of ever longer sequences, without collisions
        pairs = windows * (len(sequence) + 1) + sequence[k : k + places]
        names, windows, count = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(names) == places:
            return []
    depth = np.zeros(len(sequence) + 1, dtype=np.int64)
    twice = np.flatnonzero(count[windows] > 1)
    np.add.at(depth, twice, 1)
    np.add.at(depth, twice + width, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(depth) > 0, [0]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def text_runs(words: list[bytes], shortest: int) -> np.ndarray:
    """(start, length, period) of every run of at least ``shortest`` words, by start, then period."""
    numbers: dict[bytes, int] = {}
    sequence = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    if len(words) - len(numbers) < shortest // 2:
        return np.zeros((0, 3), dtype=np.int64)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for start, stop in repeated_stretches(sequence, max(1, -(-shortest // 2))):
        found.append(find_runs(sequence[start:stop], shortest) + [start, 0, 0])
    return np.concatenate(found)


def collapse_repeats(texts: DataFrame, shortest: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, runs, text) of every row: its runs of at least ``shortest`` words, and the text with one period left of each.

    Words are what stands between blanks and the control characters 9 to 13; case counts. ``runs``
    lists (start, length, period) in words, by start, then period. A word goes if any run holds it
    after that run's first period; the others are joined by single blanks. NULL, empty and blank
    texts give no runs and an empty text. Rows are independent of each other and of other columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own in text_slices(batch.column(1)):
                runs, kept = [], []
                for text in own:
                    words = (text or "").encode().split()
                    found = text_runs(words, shortest)
                    if len(found):
                        depth = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(depth, found[:, 0] + found[:, 2], 1)
                        np.add.at(depth, found[:, 0] + found[:, 1], -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                    kept.append(b" ".join(words))
                columns = [batch.column(0).slice(row, len(own)), pa.array(runs, RUNS), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "text"])

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    one = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([rows.schema["id"], T.StructField("runs", T.ArrayType(one)), T.StructField("text", T.StringType())])
    return rows.mapInArrow(run, schema)


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
