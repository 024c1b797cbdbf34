"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both tokenizers encode a text in full. Their tokens are cut into windows where both end at one byte
and both go on with a token marked by a blank, which mostly leaves single words. A window is a pair
of id tuples; each distinct pair gets a number when it is first seen, is checked to spell the same
bytes on both sides, aligned once and remembered by that number. Inside a window, every byte at which tokens of both sides end closes a group; the two
tokens that end there are linked.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.llm.tokenizing import PartTable, encode_all, library_tokenizer, text_slices

#: A link is kept as one number: the first tokenizer's id times this, plus the second one's id.
ID_RANGE = 1 << 24


def byte_level_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes take characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    single = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(single[1], 16)]) if single else piece.replace("▁", " ").encode()


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with the bytes of all their tokens."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        first = library_tokenizer(definition, split_special=True)
        second = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_level_letters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        self._a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._a_bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self._b_bytes = [_piece_bytes(second.id_to_piece(k)) for k in range(second.get_piece_size())]
        self._a_length, self._b_length = (np.array([len(t) for t in own]) for own in (self._a_bytes, self._b_bytes))
        #: The digits of every id, followed by each of the marks that can come after it in a group.
        self._marked = max(len(self._a_bytes), len(self._b_bytes))
        self._digits = [b"%d%c" % (k, mark) for mark in b",|;" for k in range(self._marked)]
        self._encode_a = lambda parts: encode_all(first, [" " + part for part in parts])
        self._encode_b = lambda parts: second.encode(parts, num_threads=1)
        self._forget()
        self._windows = PartTable(self._add_windows, self._forget)

    def _forget(self) -> None:
        """Start without known windows: their groups as text, tokens of A and B, and links."""
        self._groups: list[bytes] = []
        self._counts = np.zeros((0, 2), dtype=np.int64)
        self._links = np.zeros(0, dtype=np.int64)
        self._link_ends = np.zeros(1, dtype=np.int64)

    def _add_windows(self, parts: list[str]) -> range:
        """Align the windows of new parts, and return their numbers."""
        known = len(self._groups)
        self._align([" " + part for part in parts], self._encode_a(parts), self._encode_b(parts))
        return range(known, len(self._groups))

    def _align(self, parts: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> None:
        """Align windows all at once: their tokens are laid out as one long run of bytes."""
        a, b = (np.fromiter(chain.from_iterable(own), dtype=np.int64) for own in (a_ids, b_ids))
        counts = np.stack([np.fromiter(map(len, own), dtype=np.int64) for own in (a_ids, b_ids)], axis=1)
        a_end, b_end = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        a_last, b_last = np.cumsum(counts, axis=0).T - 1
        spelled = "".join(parts).encode()
        same = counts.all() and np.array_equal(a_end[a_last], b_end[b_last])
        same = same and b"".join(map(self._a_bytes.__getitem__, a)) == spelled == b"".join(map(self._b_bytes.__getitem__, b))
        if not same and len(parts) > 1:
            half = len(parts) // 2
            self._align(parts[:half], a_ids[:half], b_ids[:half])
            self._align(parts[half:], a_ids[half:], b_ids[half:])
            return
        if not same:
            self._groups.append(b"")
            self._counts = np.concatenate([self._counts, [[0, 0]]])
            self._link_ends = np.append(self._link_ends, self._link_ends[-1])
            return
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        a_closes, b_closes = np.searchsorted(a_end, shared), np.searchsorted(b_end, shared)
        a_mark, b_mark = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_mark[a_closes], b_mark[b_closes] = 1, 2
        group = np.concatenate([2 * np.searchsorted(shared, a_end), 2 * np.searchsorted(shared, b_end) + 1])
        written = np.concatenate([a + a_mark * self._marked, b + b_mark * self._marked])[np.argsort(group, kind="stable")]
        digits = list(map(self._digits.__getitem__, written.tolist()))
        stops = (a_last + b_last + 2).tolist()
        self._groups.extend(b"".join(digits[i:k]) for i, k in zip([0, *stops], stops))
        self._counts = np.concatenate([self._counts, counts])
        self._links = np.concatenate([self._links, a[a_closes] * ID_RANGE + b[b_closes]])
        self._link_ends = np.concatenate([self._link_ends, self._link_ends[-1] + np.searchsorted(shared, a_end[a_last]) + 1])

    def align_texts(self, texts: list[str | None]) -> tuple[pa.Array, ...]:
        """A tokens, B tokens, groups, distinct links and their numbers of each text; nothing where tokens do not spell it."""
        windows = self._windows.look_up([text or "" for text in texts])
        flat = np.fromiter(chain.from_iterable(windows), dtype=np.int64)
        first = np.cumsum([0, *map(len, windows)])[:-1]
        whole = np.minimum.reduceat(self._counts[flat, 0], first) > 0
        counts = np.add.reduceat(self._counts[flat], first) * whole[:, None]
        groups = [b"".join(map(self._groups.__getitem__, own))[:-1] if fine else b"" for own, fine in zip(windows, whole)]
        size = np.diff(self._link_ends)[flat] * np.repeat(whole, np.diff(np.append(first, len(flat))))
        place = np.repeat(self._link_ends[flat] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
        owner = np.repeat(np.arange(len(texts)), np.add.reduceat(size, first))
        order = np.lexsort([self._links[place], owner])
        links, owner = self._links[place][order], owner[order]
        new = np.flatnonzero(np.append(True, (links[1:] != links[:-1]) | (owner[1:] != owner[:-1]))[: len(links)])
        ends = pa.array(np.searchsorted(owner[new], np.arange(len(texts) + 1)), pa.int32())
        lists = (pa.ListArray.from_arrays(ends, pa.array(own)) for own in (links[new], np.diff(np.append(new, len(links)))))
        return pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(groups, pa.string()), *lists


@lru_cache(maxsize=1)
def _tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """The pair, kept between the tasks of a worker."""
    gc.set_threshold(100_000)  # the tables of remembered tuples hold no cycles, and scanning them often is slow
    return TokenizerPair(definition, model)


def align_tokens(texts: DataFrame, definition_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_a, n_b, groups, links, times) of every row: its token groups and distinct links.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds each linked id pair once, as
    ``a * ID_RANGE + b``, and ``times`` how often. NULL and empty texts, and texts that either
    tokenizer does not give back unchanged, have no tokens. Rows are independent, so repeated rows,
    NULL ids and other columns do not matter.
    """
    with open(definition_file, encoding="utf-8") as file:
        definition = file.read()
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizer_pair(definition, model)
        for batch in batches:
            for row, own in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)), *pair.align_texts(own)], names=schema.names)

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    longs = T.ArrayType(T.LongType())
    schema = T.StructType(
        [T.StructField("id", rows.schema["id"].dataType), T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType())]
        + [T.StructField("groups", T.StringType()), T.StructField("links", longs), T.StructField("times", longs)]
    )
    return rows.mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count, best) of every id pair linked anywhere: how often, and whether no other pair of its B id is as frequent.

    Of two tokens that end at one byte, one is the end of the other. There are thus never more rows
    than the tokens of both vocabularies have bytes, however large the corpus is.
    """
    each = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("each"))
    counts = each.groupBy(F.col("each.links").alias("link")).agg(F.sum("each.times").alias("count"))
    second = F.col("link") % ID_RANGE
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    return counts.join(highest, second == F.col("second")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def rate_links(counts: DataFrame) -> Column:
    """A function of (links, times): a struct of ``n_links``, ``n_best`` and ``count_sum`` of a text.

    ``counts`` comes from :func:`link_counts`, whose size the vocabularies bound, so it is held in every task.
    """
    table = counts.select("link", "count", F.col("best").cast("long").alias("best")).toArrow().sort_by("link")
    link, count, best = (table[name].to_numpy() for name in ("link", "count", "best"))

    @F.arrow_udf("struct<n_links long, n_best long, count_sum long>")
    def rated(links: pa.Array, times: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(links).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        number = times.flatten().to_numpy()
        at = np.searchsorted(link, links.flatten().to_numpy())
        sums = [np.concatenate([[0], np.cumsum(own)]) for own in (number, number * best[at], number * count[at])]
        return pa.StructArray.from_arrays([pa.array(own[ends[1:]] - own[ends[:-1]]) for own in sums], ["n_links", "n_best", "count_sum"])

    return rated
