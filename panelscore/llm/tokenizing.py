"""Token ids of whole texts, with each distinct word encoded once.

The tokenizers used here never join characters across a single blank between two others, so the ids
of a text are those of its parts between such blanks, one after the other. Parts that were seen
before are looked up, which is several times faster than encoding whole texts and gives equal ids.
The blanks themselves are left out of the parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa

#: Characters of distinct parts remembered between slices.
REMEMBERED = 5_000_000
#: Bytes of text encoded at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_LONE_BLANK = re.compile(r" (?<=[^\s▁] )(?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """(row of the first text, texts) for runs of texts of about ``limit`` characters."""
    texts: list[str | None] = []
    start = size = 0
    for row, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= limit:
            yield start, texts
            texts, start, size = [], row + 1, 0
    if texts:
        yield start, texts


class PartTable:
    """What ``encode_parts`` says of each text part, remembered while there is room.

    ``forget`` is called when the table starts anew, for state that ``encode_parts`` keeps.
    """

    def __init__(self, encode_parts: Callable[[list[str]], Iterable], forget: Callable[[], None] = lambda: None):
        self._encode_parts, self._forget = encode_parts, forget
        self._seen: dict = {}
        self._size = 0

    def look_up(self, texts: list[str]) -> list[list]:
        """The remembered value of every part of every text."""
        cut = [_LONE_BLANK.split(text) for text in texts]
        parts = set(chain.from_iterable(cut))
        self._make_room()
        self._add(list(parts.difference(self._seen)))
        return [list(map(self._seen.__getitem__, own)) for own in cut]

    def values(self, parts: list[str]) -> list:
        """The remembered value of every one of some distinct parts."""
        self._make_room()
        found = list(map(self._seen.get, parts))
        self._add([part for part, value in zip(parts, found) if value is None])
        return [self._seen[part] if value is None else value for part, value in zip(parts, found)]

    def _make_room(self) -> None:
        if self._size > REMEMBERED:
            self._seen, self._size = {}, 0
            self._forget()

    def _add(self, new: list[str]) -> None:
        if new:
            self._seen.update(zip(new, self._encode_parts(new)))
            self._size += sum(map(len, new))


def library_tokenizer(definition: str, split_special: bool = False):
    """A tokenizer from the text of its JSON file; ``split_special`` reads special tokens in texts as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = split_special
    return tokenizer


def encode_all(tokenizer, parts: list[str]) -> list[list[int]]:
    """The ids of every part, without special tokens; a few parts at a time, as the library's results are large."""
    runs = (parts[k : k + 4096] for k in range(0, len(parts), 4096))
    return [one.ids for run in runs for one in tokenizer.encode_batch_fast(run, add_special_tokens=False)]
