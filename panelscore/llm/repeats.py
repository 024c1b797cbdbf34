"""Passages that an earlier document has too, removed byte by byte.

Every string of ``LENGTH`` bytes is named by the least hash among its runs of ``GRAM`` bytes, so
equal strings have equal names wherever they stand. Neighbouring strings mostly share their name
and travel as one stretch. Stretches of one name that are equal as a whole are settled at once by
the smallest id; only where different stretches share a name, at the borders of repeated passages,
are single strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.llm.stored import Workspace
from panelscore.llm.text_arrays import ByteHashes, slices

#: Bytes of the strings compared, and of the runs that name them.
LENGTH, GRAM = 50, 24
#: Bits kept of a stretch's name and of its own hash; they are only compared together.
NAME_BITS, STRETCH_BITS = 44, 48


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, name, stretch, start, strings) of all runs of neighbouring strings with one name."""
    for batch in batches:
        for row, data, offsets in slices(batch.column(1)):
            if len(data) < LENGTH:
                continue
            hashes = ByteHashes(data)
            at = np.arange(len(data) - GRAM + 1)
            names = _least(hashes.of(at, at + GRAM), LENGTH - GRAM + 1)
            inside = np.ones(len(names) + LENGTH, dtype=bool)
            for end in offsets[1:]:
                inside[max(0, end - LENGTH + 1) : end] = False
            inside = inside[: len(names)]
            first = inside.copy()
            first[1:] &= (names[1:] != names[:-1]) | ~inside[:-1]
            last = inside.copy()
            last[:-1] &= (names[1:] != names[:-1]) | ~inside[1:]
            start, stop = np.flatnonzero(first), np.flatnonzero(last)
            text = np.searchsorted(offsets, start, side="right") - 1
            whole = hashes.of(start, stop + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text + row)),
                    pa.array((names[start] >> np.uint64(64 - NAME_BITS)).astype(np.int64)),
                    pa.array((whole >> np.uint64(64 - STRETCH_BITS)).astype(np.int64)),
                    pa.array((start - offsets[text]).astype(np.int64)),
                    pa.array((stop - start + 1).astype(np.int64)),
                ],
                names=["id", "name", "stretch", "start", "strings"],
            )


def _singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, string, start) of every string in the listed stretches of each text."""
    for batch in batches:
        for row, places in enumerate(batch.column(2).to_pylist()):
            text = batch.column(1)[row].as_py().encode()
            start = np.concatenate([np.arange(p["start"], p["start"] + p["strings"]) for p in places])
            strings = ByteHashes(np.frombuffer(text, dtype=np.uint8)).of(start, start + LENGTH)
            owner = batch.column(0).take(pa.array(np.full(len(start), row)))
            yield pa.RecordBatch.from_arrays([owner, pa.array(strings.view(np.int64)), pa.array(start)], names=["id", "string", "start"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, int, int, str]] = []
        for text, places in zip(batch.column(1), batch.column(2).to_pylist()):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            depth = np.zeros(len(data) + 1, dtype=np.int64)
            for place in places or ():
                depth[place["start"]] += 1
                depth[place["stop"]] -= 1
            covered = np.cumsum(depth)[:-1] > 0
            spans = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].sum())
            out.append((len(data), int(covered.sum()), spans, hashlib.sha256(data[~covered].tobytes()).hexdigest()))
        parts = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(part, kind) for part, kind in zip(parts, kinds))],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) of every row.

    A byte goes if a string of ``LENGTH`` bytes that covers it also stands in a document with a
    smaller id. Strings never cross documents; repeats within one document stay. NULL texts count
    as empty; a row without an id keeps its text and makes no other row lose any. ids are expected
    to be unique; equal rows are treated alike.
    """
    workspace = Workspace(documents.sparkSession, "repeats")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_field = T.StructField("id", texts.schema["id"].dataType)

    def longs(*names: str) -> T.StructType:
        return T.StructType([id_field, *[T.StructField(name, T.LongType()) for name in names]])

    named = texts.where("id is not null").mapInArrow(_stretches, longs("name", "stretch", "start", "strings"))
    named = named.repartition("name")  # serves both windows
    equal, same_name = Window.partitionBy("name", "stretch"), Window.partitionBy("name")
    named = named.withColumn("first", F.min("id").over(equal))
    own = F.when(F.col("id") == F.col("first"), F.col("stretch"))
    named = named.withColumns({"low": F.min(own).over(same_name), "high": F.max(own).over(same_name)})
    named = workspace.store(named.where("id > first or low <> high").drop("low", "high", "name", "stretch"), "stretches", free_shuffles=True)

    stop = F.col("start") + F.col("strings") - 1 + LENGTH
    whole = named.where("id > first").select("id", "start", stop.alias("stop"))
    unsettled = named.where("id = first").groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("places"))
    single = texts.join(unsettled, "id").select("id", "text", "places").mapInArrow(_singles, longs("string", "start"))
    single = single.withColumn("first", F.min("id").over(Window.partitionBy("string"))).where("id > first")
    single = single.select("id", "start", (F.col("start") + LENGTH).alias("stop"))
    places = whole.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("places"))
    places = workspace.store(places, "places", free_shuffles=True)
    kinds = T.StructType([*longs("n_bytes", "n_removed", "n_spans").fields, T.StructField("kept_sha256", T.StringType())])
    found = texts.join(places, "id", "left").select("id", "text", "places").mapInArrow(_removed, kinds)
    return found.withColumnRenamed("id", id_column)
