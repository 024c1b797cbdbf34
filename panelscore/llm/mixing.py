"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.stored import Workspace

#: Runs of anything but blank and the control characters 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"
#: Sources and bytes of their names up to which the table of targets is sent to every task.
SMALL_SOURCES, SMALL_BYTES = 100_000, 16_000_000


def word_count(text: Column) -> Column:
    """Words of a text; none in a NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows (source, size): how much the mix takes of each source.

    Sources in order of their names, NULL last, weigh ``weights`` in turn and share ``share`` times
    the total. None takes more than ``most`` times its size; what it leaves goes to the others by
    weight. That is a water level: a source takes its weight times the level, or its limit, and the
    level is the highest among those that follow from filling the first 0, 1, 2, ... sources whose
    limits are lowest for their weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled, everywhere = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / weight_left)
    return levels.select(
        "source", "source_size", F.least("limit", F.max("level").over(everywhere) * F.col("weight")).alias("target")
    )


def mixing_plan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """(row, size, source_size, target, copies) of every document; ``row`` holds its own columns.

    ``size`` counts words. A source's rate is its target over its size; a document is taken
    floor(rate) times, and once more if a hash of its id and ``seed`` falls below the fraction of
    the rate, so reruns agree. NULL is a source of its own; documents without words have size 0;
    repeated rows share their fate; an empty table gives an empty plan. ``share`` may not exceed
    ``most``.
    """
    if share > most:
        raise ValueError("share may not exceed most: the sources could not fill the mix")
    rows = documents.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
    )
    targets = Workspace(documents.sparkSession, "mixing").store(
        source_targets(rows.select("source", "size"), weights, share, most), "targets"
    )
    names = targets.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("source")), F.lit(0))).first()
    small = names[0] <= SMALL_SOURCES and names[1] <= SMALL_BYTES
    targets = targets.withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64(F.col(f"row.{id_column}"), F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return rows.join(F.broadcast(targets) if small else targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as ``mixing_plan`` takes it, with its own columns."""
    plan = mixing_plan(documents, **options).where("copies > 0")
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
