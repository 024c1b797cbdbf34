"""A uniform shuffle of a table into shards of exact size.

How many rows each stored partition sends to each block of a shard is one draw of a communication
matrix: its rows sum to the partition sizes, its columns to the block sizes, and it is distributed
as if all rows had been shuffled at once (multivariate hypergeometric). A partition then permutes
its rows and deals them out by its row of the matrix, rows travel to their blocks, and each block
permutes what it has received. Every order of all rows is equally likely, and no task holds more
than a partition or a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.stored import Workspace

#: Rows of a block, at most; a shard is a run of whole blocks.
BLOCK_ROWS = 100_000
#: ``monotonically_increasing_id`` counts rows below this bit and partitions above it.
_ROW_BITS = 33
_NUMPY_LIMIT = 10**9


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` from an urn, also for urns beyond NumPy's limit."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    low, high = max(0, draws - bad), min(good, draws)
    mode = (draws + 1) * (good + 1) // (good + bad + 2)
    spread = int(12 * np.sqrt(draws * (good / (good + bad)) * (bad / (good + bad)))) + 50
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    ratio = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1], side="right")])


def draw_counts(rng: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows fall to each block, given the room left in every block."""
    total = int(room.sum())
    if total < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(room, draws, method="marginals")
    out = np.zeros_like(room)
    for k, own in enumerate(room):
        total -= int(own)
        out[k] = _hypergeometric(rng, int(own), total, draws)
        draws -= int(out[k])
    return out


def communication_row(part: int, parts: np.ndarray, blocks: np.ndarray, seed: int) -> np.ndarray:
    """Row ``part`` of the matrix for partition sizes ``parts`` and block sizes ``blocks``.

    Halving the range of partitions again and again, with a generator seeded by the range, lets
    every task draw its own row alone, in logarithmically many steps, and still fit all others.
    """
    low, high, room = 0, len(parts), blocks.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_counts(np.random.default_rng([seed, low, high]), room, int(parts[low:middle].sum()))
        low, high, room = (low, middle, left) if part < middle else (middle, high, room - left)
    return room


def even_sizes(total: int, pieces: int) -> np.ndarray:
    """``total`` cut into ``pieces`` sizes that differ by one at most, larger ones first."""
    return total // pieces + (np.arange(pieces) < total % pieces).astype(np.int64)


def _dealer(parts: dict[int, int], blocks: np.ndarray, seed: int):
    numbers = {part: k for k, part in enumerate(parts)}
    sizes = np.array(list(parts.values()), dtype=np.int64)
    latest: dict[int, np.ndarray] = {}

    def dealt(part: int) -> np.ndarray:
        if part not in latest:
            latest.clear()
            row = communication_row(numbers[part], sizes, blocks, seed)
            latest[part] = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(blocks)), row))
        return latest[part]

    def block_of(place: pd.Series) -> pd.Series:
        at = place.to_numpy()
        out = np.empty(len(at), dtype=np.int64)
        for part in np.unique(at >> _ROW_BITS):
            own = (at >> _ROW_BITS) == part
            out[own] = dealt(int(part))[at[own] & ((1 << _ROW_BITS) - 1)]
        return pd.Series(out)

    return block_of


def _numbered_files(rows: DataFrame, kept: list[str]) -> DataFrame:
    """``rows`` of stored Parquet files with their place: the number of their file and their number in it."""
    file, row = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), file, row)
    files = sorted(r["file"] for r in placed.select("file").distinct().collect())
    numbers = rows.sparkSession.createDataFrame(list(enumerate(files)), "part long, file string")
    place = F.shiftleft("part", _ROW_BITS) + F.col("at")
    return placed.join(F.broadcast(numbers), "file").select("row", place.alias("place"))


def shuffle_into_shards(
    rows: DataFrame, shards: int = 16, seed: int = 1, block_rows: int = BLOCK_ROWS, as_stored: bool = False
) -> DataFrame:
    """All ``rows`` in uniformly random order, with columns ``shard`` and ``slot`` (from 0 in each shard).

    Shard sizes differ by one row at most. Content plays no part: NULLs, long texts and repeated
    rows are dealt like any other row, an empty table gives an empty result, and columns of the
    input named ``shard`` or ``slot`` are replaced. A rerun over the same stored input with the same
    seed and read settings gives the same order.

    Every row needs a place that stays the same however often it is read. ``as_stored`` says that
    ``rows`` are all rows of Parquet files, just as read: they are then told apart by file and number in
    it. Otherwise a copy is stored first.
    """
    workspace = Workspace(rows.sparkSession, "shards")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    if as_stored:
        fixed = _numbered_files(rows, kept)
    else:
        whole = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
        fixed = workspace.store(rows.select(whole, F.monotonically_increasing_id().alias("place")), "rows")
    part = F.shiftright("place", _ROW_BITS).alias("part")
    parts = {r["part"]: r["count"] for r in fixed.groupBy(part).count().orderBy("part").collect()}
    shard_sizes = even_sizes(sum(parts.values()), shards)
    per_shard = max(1, -(-int(shard_sizes[0]) // block_rows))
    blocks = np.concatenate([even_sizes(int(size), per_shard) for size in shard_sizes])
    # Slots before a block, in closed form: whole blocks of the common size and one row more for each larger one.
    shard, within = F.expr(f"block div {per_shard}"), F.expr(f"block % {per_shard}")
    size = F.lit(int(shard_sizes[-1])) + (shard < F.lit(int(shard_sizes.sum() % shards))).cast("long")
    before = within * F.floor(size / per_shard) + F.least(within, size % per_shard)
    in_block = Window.partitionBy("block").orderBy(F.xxhash64("place", F.lit(seed)), "place")
    deal = F.pandas_udf(_dealer(parts, blocks, seed), "long")
    return fixed.withColumn("block", deal("place")).select(
        "row.*", shard.cast("int").alias("shard"), (before + F.row_number().over(in_block) - 1).alias("slot")
    )
