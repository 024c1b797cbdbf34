"""Words and word shingles of many texts at once, as NumPy arrays over Arrow string buffers.

A slice of a text column is one run of UTF-8 bytes plus the offset at which each text starts. Words
are found and hashed on those bytes without making a Python object per word, so that tasks stay
fast and use memory in proportion to one slice, whatever the length of the column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21
#: Bytes whose powers are held at once while words are hashed.
PIECE_BYTES = 1 << 18
#: The white space that separates words: blank and the control characters 0x09 to 0x0D.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15  # 5 modulo 8, hence invertible and of high order modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[list(BLANKS)] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``size``."""
    if len(_powers.get("base", ())) < size:
        for name, factor in (("base", _BASE), ("inverse", _BASE_INVERSE)):
            table = np.full(max(size, PIECE_BYTES + 1), factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["base"], _powers["inverse"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal results only for equal values."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, bytes, text offsets) for runs of texts of about ``limit`` bytes.

    A NULL text counts as empty. ``offsets`` has one entry more than the slice has texts.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = (chunk.fill_null("") if chunk.null_count else chunk).cast(pa.large_string())
        _, ends, data = chunk.buffers()
        offsets = np.frombuffer(ends, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        buffer = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(chunk):
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), len(chunk))
            yield row + start, buffer[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
            start = stop
        row += len(chunk)


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts."""
    apart = blank[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = ~apart
    starts[1:] &= apart[:-1] | first[1:-1]
    ends = ~apart
    ends[:-1] &= apart[1:] | first[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the letters A to Z taken as a to z."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        high = int(ends[stop - 1])
        base, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_FOLDED[data[low:high]] * base[: high - low], out=sums[1:])
        begin = starts[at:stop] - low
        out[at:stop] = (sums[ends[at:stop] - low] - sums[begin]) * inverse[begin]
        at = stop
    return mixed(out)


class ByteHashes:
    """64-bit hashes of any substrings of a run of bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        base, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * base[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def shingle_hashes(words: np.ndarray, text: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, ordered by text, and the offsets of each text's runs.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    per_text = np.bincount(text, minlength=texts)
    word_at = np.concatenate([[0], np.cumsum(per_text)])
    runs = np.where(per_text >= width, per_text - width + 1, (per_text > 0).astype(np.int64))
    run_at = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(texts), runs)
    begin = word_at[owner] + np.arange(run_at[-1]) - run_at[owner]
    length = np.minimum(per_text, width)[owner]
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        term = padded[begin + k]
        out = out * np.uint64(_BASE) + (term if width == 1 else np.where(length > k, term, np.uint64(0)))
    return mixed(out), run_at


def distinct_shingles(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text of a column."""
    for row, data, offsets in slices(column):
        starts, ends, text = word_bounds(data, offsets)
        runs, at = shingle_hashes(word_hashes(data, starts, ends), text, len(offsets) - 1, width)
        for k in range(len(at) - 1):
            own = np.sort(runs[at[k] : at[k + 1]])
            yield row + k, own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
