"""Benchmark passages inside documents, also with small changes.

Windows of words are embedded by a random walk (CGK): at every step the current word is written out
and the walk moves on or stays, as a random bit of that word says. Texts a few edits apart fall
back into step, so their edit distance becomes a small Hamming distance between the walks. Hashes
of a few sampled steps, repeated with other samples and another walk, find windows near those of a
benchmark item; the edit distance between item and passage then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from panelscore.llm.text_arrays import mixed, slices, word_bounds, word_hashes

#: Independent walks, samples of each walk's steps, and steps in a sample.
WALKS, SAMPLES, STEPS = 2, 3, 7
#: Windows of 2**LONGEST_BAND words and more are told apart by that many words.
LONGEST_BAND = 3
#: Documents are looked at from every n-th word; items from each word of their first half.
MOST_STRIDE = 3
#: Letters of the runs that a candidate passage must share with the item before edits are counted.
GRAM = 4
_FILTER_BITS = 22


def _range(band: int) -> int:
    """Steps that a walk takes within a window of 2**band words, which about three quarters of it last."""
    return max(1, 3 * 2**band // 2)


def _samples(band: int) -> np.ndarray:
    """The sampled steps of a band, for every repetition: one from each part of the range."""
    rng = np.random.default_rng(band)
    edges = np.linspace(0, _range(band), STEPS + 1)
    return np.floor(edges[:-1] + rng.random((WALKS * SAMPLES, STEPS)) * np.diff(edges)).astype(np.int64)


def window_keys(words: np.ndarray, starts: np.ndarray, bands: list[int]) -> dict[int, np.ndarray]:
    """Per band the keys (repetition, window) of the windows that start at ``starts``."""
    padded = np.concatenate([words, np.zeros(_range(max(bands)) + 1, dtype=np.uint64)])
    samples = {band: _samples(band) for band in bands}
    keys = {band: np.full((WALKS * SAMPLES, len(starts)), band + 1, dtype=np.uint64) for band in bands}
    for walk in range(WALKS):
        moves = mixed(padded + np.uint64(walk + 1))
        at = starts.copy()
        for step in range(_range(max(bands))):
            for band in bands:
                for k in range(walk * SAMPLES, (walk + 1) * SAMPLES):
                    for _ in range(int((samples[band][k] == step).sum())):
                        keys[band][k] = keys[band][k] * np.uint64(0x9E3779B97F4A7C15) + padded[at]
            at = at + ((moves[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return {band: mixed(own + np.arange(len(own), dtype=np.uint64)[:, None]) for band, own in keys.items()}


def passage_distance(item: str, passage: str) -> int:
    """Edits between ``item`` and the part of ``passage`` most like it, by bit-parallel dynamic programming."""
    size, places = len(item), {}
    for k, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << k
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best = size
    for letter in passage:
        same = places.get(letter, 0)
        level = (((same & plus) + plus) ^ plus) | same | minus
        rise, fall = minus | (full & ~(level | plus)), plus & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus, minus = fall | (full & ~(level | rise)), rise & level
        best = min(best, distance)
    return best


@dataclass(frozen=True)
class ItemIndex:
    """Window keys of benchmark items, sorted, with the item and offset that each belongs to."""

    texts: list[str]
    grams: list[set[str]]
    sizes: np.ndarray
    stride: int
    bands: list[int]
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    filter: np.ndarray
    edits: float

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, edits) for every item found in every text."""
        if not len(self.keys):
            return
        for row, data, ends in slices(column):
            begin, end, text = word_bounds(data, ends)
            if not len(begin):
                continue
            words = word_hashes(data, begin, end)
            first = np.searchsorted(text, np.arange(len(ends)))
            starts = np.flatnonzero((np.arange(len(words)) - first[text]) % self.stride == 0)
            found = set()
            for keys in window_keys(words, starts, self.bands).values():
                for own in keys:
                    likely = np.flatnonzero(self.filter[own >> np.uint64(64 - _FILTER_BITS)])
                    low, high = (np.searchsorted(self.keys, own[likely], side=side) for side in ("left", "right"))
                    for k in np.flatnonzero(high > low):
                        for hit in range(low[k], high[k]):
                            found.add((int(self.items[hit]), int(starts[likely[k]]), int(self.offsets[hit])))
            best: dict[tuple[int, int], int] = {}
            tried = set()
            for item, start, offset in sorted(found):
                owner = int(text[start])
                low = start - offset
                if best.get((owner, item)) == 0 or (item, low) in tried:
                    continue
                tried.add((item, low))
                slack = 2 + int(self.edits * self.sizes[item])
                low, high = max(low - slack, first[owner]), min(low + self.sizes[item] + slack, first[owner + 1])
                passage = _plain(bytes(data[begin[low] : end[high - 1]]).decode("utf-8", "replace"))
                most = int(self.edits * len(self.texts[item]))
                if len(self.grams[item] & _grams(passage)) < len(self.grams[item]) - GRAM * most:
                    continue  # an edit changes no more than GRAM of the item's letter runs
                distance = passage_distance(self.texts[item], passage)
                if distance <= most:
                    best[owner, item] = min(distance, best.get((owner, item), distance))
            for (owner, item), distance in sorted(best.items()):
                yield row + owner, item, distance


_FOLD = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)} | {c: " " for c in "\t\n\v\f\r"})


def _plain(text: str) -> str:
    """Lower-case letters A to Z, and single blanks between words."""
    return " ".join(word for word in text.translate(_FOLD).split(" ") if word)


def _grams(text: str) -> set[str]:
    return {text[k : k + GRAM] for k in range(len(text) - GRAM + 1)}


def index_items(texts: list[str | None], edits: float = 0.15) -> ItemIndex:
    """Index benchmark items; those that are NULL or blank are found nowhere."""
    plain = [_plain(text or "") for text in texts]
    sizes = np.array([len(text.split(" ")) if text else 0 for text in plain], dtype=np.int64)
    stride = int(min(MOST_STRIDE, max(1, sizes[sizes > 0].min(initial=2 * MOST_STRIDE) // 2)))
    keys, items, offsets, bands = [], [], [], set()
    for item, text in enumerate(plain):
        if not text:
            continue
        for _, data, ends in slices(pa.array([text])):
            begin, end, _ = word_bounds(data, ends)
            words = word_hashes(data, begin, end)
        starts = np.arange(max(stride, int(sizes[item]) - 2**LONGEST_BAND + 1))
        starts = starts[starts < sizes[item]]
        band_of = np.array([min(int(sizes[item] - s).bit_length() - 1, LONGEST_BAND) for s in starts])
        for band in sorted(set(band_of.tolist())):
            own = starts[band_of == band]
            made = window_keys(words, own, [band])[band]
            bands.add(band)
            keys.append(made.ravel())
            items.append(np.full(made.size, item))
            offsets.append(np.tile(own, len(made)))
    flat = np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)
    order = np.argsort(flat, kind="stable")
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    known[flat >> np.uint64(64 - _FILTER_BITS)] = True
    joined = [np.concatenate(part)[order] if part else np.zeros(0, dtype=np.int64) for part in (items, offsets)]
    return ItemIndex(plain, [_grams(text) for text in plain], sizes, stride, sorted(bands), flat[order], *joined, known, edits)


def item_indexes(benchmark: DataFrame, item_column: str, text_column: str, edits: float, per_pass: int) -> Iterator[tuple[list, Broadcast]]:
    """The items in portions of ``per_pass``, each with its index as sent to the executors."""
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).toLocalIterator()
    portion: list = []
    for row in rows:
        portion.append(row)
        if len(portion) == per_pass:
            yield [r["item"] for r in portion], context.broadcast(index_items([r["text"] for r in portion], edits))
            portion = []
    if portion:
        yield [r["item"] for r in portion], context.broadcast(index_items([r["text"] for r in portion], edits))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    edits: float = 0.15,
    per_pass: int = 20_000,
) -> DataFrame:
    """(id, item id, distance) of every benchmark item that stands in a document.

    A document holds an item if some passage of it is at most ``edits`` times the item's length in
    single-letter edits away, case of A to Z and kind of white space apart. Documents without
    passages, NULL and empty texts give no row; a repeated row gives its rows again. Documents stay
    where they are read: only the items travel, ``per_pass`` of them at a time.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kinds = texts.schema["id"].dataType, benchmark.schema[item_column].dataType
    schema = T.StructType([T.StructField(id_column, kinds[0]), T.StructField(item_column, kinds[1]), T.StructField("distance", T.LongType())])

    def searched(names: list, index: Broadcast):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(index.value.leaks(batch.column(1)))
                rows = pa.array([row for row, _, _ in hits], pa.int64())
                items = pa.array([names[item] for _, item, _ in hits], to_arrow_type(kinds[1]))
                found = [batch.column(0).take(rows), items, pa.array([d for _, _, d in hits], pa.int64())]
                if hits:
                    yield pa.RecordBatch.from_arrays(found, names=[id_column, item_column, "distance"])

        return texts.mapInArrow(search, schema)

    parts = [searched(names, index) for names, index in item_indexes(benchmark, item_column, text_column, edits, per_pass)]
    return reduce(DataFrame.unionByName, parts) if parts else documents.sparkSession.createDataFrame([], schema)


def without_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    edits: float = 0.15,
    per_pass: int = 20_000,
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see ``find_leaks``."""

    def clean(index: Broadcast):
        @F.arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            out = np.ones(len(texts), dtype=bool)
            out[[row for row, _, _ in index.value.leaks(texts)]] = False
            return pa.array(out)

        return is_clean(F.col(text_column).cast("string"))

    for _, index in item_indexes(benchmark, item_column, text_column, edits, per_pass):
        documents = documents.where(clean(index))
    return documents
