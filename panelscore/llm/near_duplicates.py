"""Texts whose word shingles overlap: an exact Jaccard join through parity sketches.

A text is the set of its distinct word shingles. Its sketch has a number of words that depends on
the size band of the set; every shingle is XORed into the sketch word that its hash names. A
shingle that only one of two sets holds changes one word at most, so the number of differing words
(the Hamming distance over words) never exceeds the symmetric difference. Sets of ``a`` and ``b``
shingles at similarity s differ in at most (1 - s) / (1 + s) * (a + b) shingles; a band's sketches
have one word more than that, hence two similar sets agree in at least one word, and joining on
(band, word number, word) finds them. Words without shingles agree too, but would join unrelated
sets; a set that may agree with a similar one in such words only is also joined by its smallest
shingles: one more than a similar set can lack. Found pairs are checked against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.llm.components import components
from panelscore.llm.stored import Workspace
from panelscore.llm.text_arrays import distinct_shingles, mixed

#: Sets of 2**WIDEST_BAND shingles and more are sketched over a share of all possible shingles,
#: chosen by hash, that leaves them the size of this band: some 20 words of two such sketches agree
#: at the threshold, and the chance that none does is below 1e-10. Words made of one shingle
#: are left out there, because a common line would fill them alike in many unrelated texts.
WIDEST_BAND = 7


def sketch_words(band: int, percent: int) -> int:
    """Words of a band's sketches: one more than its sets can differ in at the threshold."""
    largest = 2 ** (min(band, WIDEST_BAND) + 1) - 1
    return (100 - percent) * 2 * largest // (100 + percent) + 1


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of one sorted set of distinct shingle hashes; similar sets share at least one."""
    size, keys, by_shingle = len(shingles), [], False
    if not size:
        return np.zeros(0, dtype=np.int64)
    for band in sorted({size.bit_length() - 1, (size * 100 // percent).bit_length() - 1}):
        own, count = shingles, sketch_words(band, percent)
        if band > WIDEST_BAND:
            own = own[own >> np.uint64(64 - (band - WIDEST_BAND)) == 0]
        slot = (own & np.uint64(0xFFFFFFFF)).astype(np.int64) % count
        words = np.zeros(count, dtype=np.uint64)
        np.bitwise_xor.at(words, slot, own)
        filled = np.bincount(slot, minlength=count)
        kept = filled >= (2 if band >= WIDEST_BAND else 1)
        if band < WIDEST_BAND:
            other = min(size * 100 // percent, 2 ** (band + 1) - 1)
            differing = (100 - percent) * (size + other) // (100 + percent)
            by_shingle |= np.count_nonzero(filled) <= differing
        named = mixed(words + mixed(np.full(1, band, dtype=np.uint64)))
        named = mixed(named + np.arange(count, dtype=np.uint64))
        keys.append(named[kept])
    if by_shingle:
        smallest = shingles[: size * (100 - percent) // 100 + 1]
        keys.append(mixed(smallest + mixed(np.full(1, 64, dtype=np.uint64))))
    return np.concatenate(keys).view(np.int64)


def _sketcher(schema: pa.Schema, width: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, parities, keys, ends = [], [], [], [], [0]
            for _, own in distinct_shingles(batch.column(1), width):
                sizes.append(len(own))
                sums.append(int(np.sum(own).view(np.int64)) if len(own) else 0)
                parities.append(int(np.bitwise_xor.reduce(own).view(np.int64)) if len(own) else 0)
                keys.append(sketch_keys(own, percent))
                ends.append(ends[-1] + len(keys[-1]))
            flat = np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.int64()),
                    pa.array(parities, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                names=["id", "size", "total", "parity", "keys"],
            )

    return sketch


def _shingler(width: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own for _, own in distinct_shingles(batch.column(1), width)]
            ends = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "shingles"])

    return shingle


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets reach the threshold."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(F.col("shared") * (100 + percent) >= F.col("both") * percent)
        .select("a", "b")
    )


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, typical, size, rest): the rarest shingles of each set that other sets have too.

    Of two similar sets, each shares one of its rarest shingles with the other's rarest, if
    "rarest" takes in one more than the shingles that a similar set may lack. Edited copies of one
    text have rare shingles of their own, so they meet here only if they are close. ``typical`` is
    the share of a set's shingles that other sets have, ``rest`` counts its more frequent ones.
    """
    single = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = single.withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).where("times > 1")
    own = Window.partitionBy("id")
    count = F.count("*").over(own)
    rank = F.row_number().over(own.orderBy("times", "shingle")) + F.col("size") - count
    ranked = shared.select("shingle", "id", "size", rank.alias("rank"), (count / F.col("size")).alias("typical"))
    return ranked.where(F.col("rank") * 100 <= F.col("size") * (100 - percent) + 100).select(
        "shingle", "id", "typical", "size", (F.col("size") - F.col("rank")).alias("rest")
    )


def _placed(rare: DataFrame, found: DataFrame) -> DataFrame:
    """``rare`` with each set's component, and the most typical set of each shingle with its own."""
    first = Window.partitionBy("shingle").orderBy(F.desc("typical"), "id")
    placed = rare.join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    lead = F.first(F.struct("id", "component")).over(first)
    return placed.withColumn("lead", lead)


def _to_leads(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and the most typical one with a shingle of its own, if in different components."""
    apart = placed.where("component <> lead.component")
    return apart.select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()


def _across(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that share a rare shingle and can be similar.

    At the rarest shingle that two sets share, they have at most their more frequent ones in common
    besides, which leaves out most pairs of texts that share a common passage only.
    """
    of = {side: [F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "rest")] for side in "xy"}
    strangers = placed.where("component <> lead.component").select("shingle", *of["x"])
    most = F.least("rest_x", "rest_y") + 1
    return (
        strangers.join(placed.select("shingle", *of["y"]), "shingle")
        .where((F.col("component_x") != F.col("component_y")) & (most * (100 + percent) >= (F.col("size_x") + F.col("size_y")) * percent))
        .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id) of every row: texts linked by a Jaccard similarity of ``percent``.

    Words are runs of other bytes than white space, A to Z taken as a to z; a text's set holds its
    distinct runs of ``width`` words, or its whole sequence if it has fewer words. ``component_id``
    is the smallest id that links lead to, the row's own included. NULL and blank texts have an
    empty set and link to nothing. A row without an id links to nothing and has no component; a
    repeated row comes back as often as it is given. Other columns are not read. ``percent`` is
    above 50.

    Equal sets are merged first. Among the sets that share a sketch word, each is checked against
    its predecessor and the first. Where a word still joins sets of different components, those are
    compared again by their rarest shingles: first with the most typical set, then across the
    components that are left. So a group of copies costs its size, not its square,
    and every pair of similar sets is either checked or already in one component.
    """
    workspace = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType
    longs = [T.StructField(name, T.LongType()) for name in ("size", "total", "parity")]
    schema = T.StructType([T.StructField("id", kind), *longs, T.StructField("keys", T.ArrayType(T.LongType()))])
    rows = workspace.store(texts.mapInArrow(_sketcher(schema, width, percent), schema), "sketches")

    known = rows.where("id is not null and size > 0")
    equal = ["size", "total", "parity"]
    first = known.groupBy(*equal).agg(F.min("id").alias("first"))
    members = workspace.store(rows.drop("keys").join(first, equal, "left").select("id", "size", "first"), "members")
    keyed = (
        known.join(members.where("id = first").select("id"), "id", "left_semi")
        .select(F.explode("keys").alias("key"), "id")
        .distinct()
    )
    by_key = Window.partitionBy("key").orderBy("id")
    near = keyed.select("key", "id", F.lag("id").over(by_key).alias("previous"), F.lead("id").over(by_key).alias("next"))
    near = near.where("previous is not null or next is not null")
    near = workspace.store(near.select("key", "id", "previous", F.first("id").over(by_key).alias("lead")), "shared-keys")

    texts = texts.where("id is not null")
    tried = near.where("previous is not null").select(F.explode(F.array("lead", "previous")).alias("a"), F.col("id").alias("b"))
    tried = workspace.store(tried.distinct(), "first-pairs")
    kind = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("shingles", T.ArrayType(T.LongType()))])
    involved = workspace.store(near.select("id").distinct(), "involved")
    sets = texts.join(involved, "id", "left_semi").mapInArrow(_shingler(width), schema)
    sets = workspace.store(sets, "sets")
    links = workspace.store(_similar(tried, sets, percent), "first-links")
    found = components(links, workspace, "first-components")

    placed = near.select("key", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    apart = placed.groupBy("key").agg(F.min(component).alias("low"), F.max(component).alias("high")).where("low <> high")
    unsettled = placed.join(apart.select("key"), "key", "left_semi").select("id").distinct()
    rare = workspace.store(_rare_shingles(sets.join(unsettled, "id", "left_semi"), percent), "rare-shingles")
    for name, candidates in (("second", _to_leads), ("third", _across)):
        pairs = workspace.store(candidates(_placed(rare, found), percent), f"{name}-pairs")
        links = links.unionByName(workspace.store(_similar(pairs, sets, percent), f"{name}-links"))
        found = components(links, workspace, f"{name}-components")
    placed = found.select(F.col("node").alias("first"), F.col("component").alias("component_id"))
    return members.join(placed, "first", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first", "id")).alias("component_id"),
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest id.

    Texts without words and rows without an id all stay; of rows that share an id one stays.
    """
    workspace = Workspace(documents.sparkSession, "without-near-duplicates")
    groups = near_duplicate_groups(documents, id_column, text_column, **options)
    groups = workspace.store(groups.groupBy(id_column).agg(F.min("component_id").alias("kept"), F.count("*").alias("rows")), "groups")
    others = groups.where((F.col("kept") != F.col(id_column))).select(id_column)
    repeated = groups.where((F.col("rows") > 1) & F.col(id_column).isNotNull()).select(id_column)
    left = documents.join(others, id_column, "left_anti")
    if repeated.isEmpty():
        return left.select(*documents.columns)
    once = left.join(repeated, id_column, "left_semi").dropDuplicates([id_column])
    return left.join(repeated, id_column, "left_anti").unionByName(once).select(*documents.columns)
