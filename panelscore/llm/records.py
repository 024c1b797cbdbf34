"""Token sequences in length-delimited binary files, with an index for reads in any order.

A record is its length (8 bytes), a checksum of the length, the data and a checksum of the data: the
framing of TFRecord files, so their readers open these files too. The data is the row's id (8 bytes,
signed) and its token ids (2 or 4 bytes each, unsigned), all little-endian. Beside each record file lies
an index: for every record, the byte at which it starts and the number of tokens before it in the
file, and one closing pair. A manifest names the files of a finished write, in order, with their
totals and the width of a token; files that a failed attempt leaves behind are in no manifest and are never read.

``spark.read`` and ``df.write`` reach the files as format ``token_records``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from panelscore.llm.tokenizing import PartTable, encode_all, library_tokenizer, text_slices

MANIFEST = "manifest.json"
#: Bytes of records that one read task takes, at most; a longer record is a task of its own.
READ_BYTES = 64 << 20
#: Bytes framed and checked at once.
PIECE_BYTES = 4 << 20
#: Characters of text whose distinct parts are looked up together.
ENCODED_AT_ONCE = 2 << 20
_WIDTH = 512
_MASK_DELTA = np.uint32(0xA282EAD8)
_HEADER, _FOOTER = 12, 4


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What four zero bytes make of the lower and of the upper half of a running CRC-32C, and ``_WIDTH`` of them of each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0x82F63B78) * (table & np.uint32(1)))

    def after_zeros(sums: np.ndarray, count: int) -> np.ndarray:
        for _ in range(count):
            sums = table[sums & np.uint32(255)] ^ (sums >> np.uint32(8))
        return sums

    half = np.arange(1 << 16, dtype=np.uint32)
    shift = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    return after_zeros(half, 4), after_zeros(half << np.uint32(16), 4), after_zeros(shift, _WIDTH)


def masked_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of the bytes from each start to its end, at least four of them.

    Every record is cut into rows of ``_WIDTH`` bytes (fewer, if all are shorter), the first one filled up
    with leading zeros, which a checksum that starts at zero ignores. All rows advance by four bytes
    together; then the rows of each record are chained.
    """
    low, high, shift = _crc_tables()
    lengths = ends - starts
    width = min(_WIDTH, -(-int(lengths.max(initial=4)) // 4) * 4)
    rows = -(-lengths // width)
    row_at = np.concatenate([[0], np.cumsum(rows)])
    padded = np.zeros(int(row_at[-1]) * width, dtype=np.uint8)
    first = row_at[1:] * width - lengths
    for at, start, end in zip(first.tolist(), starts.tolist(), ends.tolist()):
        padded[at : at + end - start] = data[start:end]
    # The usual start value of all ones equals inverting the first four bytes.
    padded[first[:, None] + np.arange(4)] ^= np.uint8(255)
    sums = np.zeros(int(row_at[-1]), dtype=np.uint32)
    for column in np.ascontiguousarray(padded.view("<u4").reshape(-1, width // 4).T):
        sums ^= column
        sums = low[sums & np.uint32(0xFFFF)] ^ high[sums >> np.uint32(16)]
    total = np.zeros(len(starts), dtype=np.uint32)
    for step in range(int(rows.max(initial=0))):
        more = np.flatnonzero(rows > step)
        own = total[more]
        total[more] = sums[row_at[more] + step]
        for k in range(4):
            total[more] ^= shift[k][(own >> np.uint32(8 * k)) & np.uint32(255)]
    total = ~total
    return ((total >> np.uint32(15)) | (total << np.uint32(17))) + _MASK_DELTA


def frame(sequences: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The records of some sequences, one after the other, and the byte at which each one ends."""
    if not sequences:
        return b"", np.zeros(0, dtype=np.int64)
    sizes = np.array([len(s) for s in sequences], dtype=np.int64)
    data = np.frombuffer(b"".join(sequences), dtype=np.uint8)
    heads = sizes.astype("<u8").view(np.uint8)
    at = np.arange(len(sizes)) * 8
    head_sums = masked_checksums(heads, at, at + 8).astype("<u4").tobytes()
    body_sums = masked_checksums(data, np.cumsum(sizes) - sizes, np.cumsum(sizes)).astype("<u4").tobytes()
    lengths = heads.tobytes()
    out = []
    for k, sequence in enumerate(sequences):
        out += [lengths[8 * k : 8 * k + 8], head_sums[4 * k : 4 * k + 4], sequence, body_sums[4 * k : 4 * k + 4]]
    return b"".join(out), np.cumsum(sizes + _HEADER + _FOOTER)


def unframe(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The sequences of the records between the given bytes; a damaged record raises an error."""
    whole = np.frombuffer(data, dtype=np.uint8)
    body, stop = starts + _HEADER, ends - _FOOTER
    sizes = np.array([int.from_bytes(data[s : s + 8], "little") for s in starts])
    sums = [np.array([int.from_bytes(data[s : s + 4], "little") for s in own], dtype=np.uint32) for own in (starts + 8, stop)]
    if not np.array_equal(sizes, stop - body) or not np.array_equal(sums[0], masked_checksums(whole, starts, starts + 8)):
        raise ValueError("a record's length does not fit its checksum or the index")
    if not np.array_equal(sums[1], masked_checksums(whole, body, stop)):
        raise ValueError("a record's data does not fit its checksum")
    return [data[s:e] for s, e in zip(body, stop)]


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; local paths may come as ``file:/...`` or without a scheme."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class _Part(WriterCommitMessage):
    name: str
    records: int
    tokens: int
    first: int | None


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, width: int):
        self.path, self.width = path, width

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        """Write one partition in the order in which its rows come; ids are whole numbers, never NULL."""
        system, folder = _place(self.path)
        system.create_dir(folder, recursive=True)
        name, offset, tokens, first = f"part-{uuid.uuid4().hex}", 0, 0, None
        index = [np.zeros((1, 2), dtype="<u8")]
        with system.open_output_stream(f"{folder}/{name}.records") as file:
            for batch in iterator:
                ids, column = batch.column("id"), batch.column("tokens")
                if first is None and len(batch):
                    first = ids[0].as_py()
                start = 0
                while start < len(batch):
                    own, size = [], 0
                    while start < len(batch) and size < PIECE_BYTES:
                        sequence = np.frombuffer(column[start].as_py(), dtype="<u4").astype(f"<u{self.width}").tobytes()
                        own.append(ids[start].as_py().to_bytes(8, "little", signed=True) + sequence)
                        size, start = size + len(own[-1]), start + 1
                    data, ends = frame(own)
                    counts = tokens + np.cumsum([(len(s) - 8) // self.width for s in own])
                    index.append(np.stack([offset + ends, counts], axis=1).astype("<u8"))
                    offset, tokens = offset + len(data), int(counts[-1])
                    file.write(data)
        whole = np.concatenate(index)
        with system.open_output_stream(f"{folder}/{name}.index") as file:
            file.write(whole.tobytes())
        return _Part(name, len(whole) - 1, tokens, first)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """List the files of all partitions by the id of their first record, in one small manifest."""
        parts = sorted((m for m in messages if m is not None and m.records), key=lambda part: part.first)
        system, folder = _place(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps({"width": self.width, "files": [[part.name, part.records, part.tokens] for part in parts]}).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Nothing to undo: without a manifest no file is read."""


@dataclass
class _Run(InputPartition):
    """Records ``low`` to ``high`` of one file; ``before`` tokens lie in earlier files."""

    name: str
    low: int
    high: int
    before: int
    width: int


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        system, folder = _place(self.path)
        with system.open_input_stream(f"{folder}/{MANIFEST}") as file:
            manifest = json.loads(file.read())
        runs, before, width = [], 0, manifest["width"]
        for name, records, tokens in manifest["files"]:
            size = width * tokens + (8 + _HEADER + _FOOTER) * records
            pieces = max(1, min(records, -(-size // READ_BYTES)))
            bounds = [records * k // pieces for k in range(pieces + 1)]
            runs += [_Run(name, low, high, before, width) for low, high in zip(bounds, bounds[1:])]
            before += tokens
        return runs or [_Run("", 0, 0, 0, width)]

    def read(self, partition: _Run) -> Iterator[pa.RecordBatch]:
        if partition.low == partition.high:
            return
        system, folder = _place(self.path)
        with system.open_input_file(f"{folder}/{partition.name}.index") as file:
            file.seek(16 * partition.low)
            index = np.frombuffer(file.read(16 * (partition.high - partition.low + 1)), dtype="<u8").reshape(-1, 2).astype(np.int64)
        at = 0
        with system.open_input_file(f"{folder}/{partition.name}.records") as file:
            while at < len(index) - 1:
                stop = max(at + 1, int(np.searchsorted(index[:, 0], index[at, 0] + PIECE_BYTES, side="right")) - 1)
                file.seek(int(index[at, 0]))
                data = file.read(int(index[stop, 0] - index[at, 0]))
                found = unframe(data, index[at:stop, 0] - index[at, 0], index[at + 1 : stop + 1, 0] - index[at, 0])
                ids = pa.array([int.from_bytes(s[:8], "little", signed=True) for s in found], pa.int64())
                start = pa.array(partition.before + index[at:stop, 1])
                tokens = [np.frombuffer(s[8:], dtype=f"<u{partition.width}").astype("<u4").tobytes() for s in found]
                yield pa.RecordBatch.from_arrays([ids, start, pa.array(tokens, pa.binary())], names=["id", "start", "tokens"])
                at = stop


class TokenRecords(DataSource):
    """Spark format ``token_records``: rows of ``id``, ``start`` (tokens before it in all files) and ``tokens``.

    ``tokens`` has 4 bytes a token; option ``width`` 2 stores vocabularies below 65,536 ids in half the space.
    """

    @classmethod
    def name(cls) -> str:
        return "token_records"

    def schema(self) -> str:
        return "id long, start long, tokens binary"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"])

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"], int(self.options.get("width", 4)))


#: Latin, Greek and Cyrillic letters. None of them joins another one in composed form.
ALPHABETS = "".join(c for c in map(chr, range(0x530)) if c.isalpha() and c != "İ")


@lru_cache(maxsize=1)
def _encoder(definition: str, word_letters: str) -> PartTable:
    """The tokenizer with the parts it has seen, as the bytes of their ids, kept between the tasks of a worker.

    Parts of ``word_letters`` alone go straight to the tokenizer's model, which takes a fifth of the time.
    """
    tokenizer = library_tokenizer(definition)
    model, letters = tokenizer.model, {}
    for letter in word_letters:
        normal = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        letters[ord(letter)] = "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal))
    is_word = re.compile(f"[{re.escape(word_letters)}]+" if word_letters else "(?!)").fullmatch

    def encode(parts: list[str]) -> Iterator[bytes]:
        others = iter(encode_all(tokenizer, [part for part in parts if not is_word(part)]))
        ids, ends = [], [0]
        for part in parts:
            ids += [token.id for token in model.tokenize(part.translate(letters))] if is_word(part) else next(others)
            ends.append(4 * len(ids))
        data = np.array(ids, dtype="<u4").tobytes()
        return (data[i:k] for i, k in zip(ends, ends[1:]))

    return PartTable(encode)


def blanks_and_case_ignored(text: str) -> str:
    """``text`` as a tokenizer reads it alike that drops white space and case, with more of its parts repeated.

    Marks after a letter become parts of their own. Special tokens keep their case.
    """
    text = _MARK_AFTER_LETTER.sub(r" \1", text.replace("\n", " "))
    return text.lower() if text.isascii() and "<|" not in text else text


# Without the bar, which follows a letter inside special tokens.
_MARK_AFTER_LETTER = re.compile(rf"([!-/:-@\[-`{{}}~])(?<=[{ALPHABETS}].)")


def _sequences(encoder: PartTable, texts: list[str], end: bytes) -> pa.Array:
    """The ids of each text and ``end``, as bytes. Each distinct part of the texts is looked up once."""
    cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
    parts = cut.flatten().dictionary_encode()
    ids = pa.array([*encoder.values(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), end], pa.binary())
    stops = cut.offsets.to_numpy()[1:]
    order = np.insert(parts.indices.to_numpy(), stops, len(ids) - 1)
    joined = ids.take(pa.array(order))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[np.concatenate([[0], stops + np.arange(1, len(texts) + 1)])]
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), data])


def token_sequences(
    texts: DataFrame,
    definition_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    read_alike: Callable[[str], str] = str,
    word_letters: str = "",
) -> DataFrame:
    """(id, tokens) of every row: the ids of its whole text and ``end_id``, 4 bytes each. A NULL text counts as empty.

    The tokenizer must be one that drops blanks. ``read_alike`` may rewrite texts in any way that leaves their
    ids the same. ``word_letters`` are letters of which any run between blanks is one word to the tokenizer,
    normalized letter by letter.
    """
    with open(definition_file, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, word_letters)
        for batch in batches:
            for row, own in text_slices(batch.column(1), ENCODED_AT_ONCE):
                tokens = _sequences(encoder, [read_alike(text or "") for text in own], end)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)), tokens], names=["id", "tokens"])

    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, tokens binary")


def write_token_records(texts: DataFrame, path: str, definition_file: str, end_id: int, width: int = 4, **reading) -> None:
    """Tokenize all ``texts`` and write them to ``path`` in the order of their ids.

    ``reading`` goes to :func:`token_sequences`. Rows without an id have no place in that order and are written first, under the smallest long.
    Equal ids stay side by side, ordered by their tokens. An empty table gives a manifest without files.
    """
    texts.sparkSession.dataSource.register(TokenRecords)
    id_column = reading.get("id_column", "doc_id")
    ordered = texts.withColumn(id_column, F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))).repartitionByRange(id_column)
    rows = token_sequences(ordered, definition_file, end_id, **reading).sortWithinPartitions("id", "tokens")
    rows.write.format("token_records").option("width", width).mode("append").save(path)


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, tokens) of every record under ``path``; ``start`` counts the tokens of all records before it."""
    spark.dataSource.register(TokenRecords)
    return spark.read.format("token_records").load(path)
