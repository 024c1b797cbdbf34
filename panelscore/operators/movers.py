"""Movers between the panel's first and last year: biggest gains and best finishers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions import round_half_even
from panelscore.spec import DEFAULT_SPEC, PanelSpec


def endpoint_changes(scored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per area present in both the first and the last year (NULL names dropped).

    The year bounds come from one small aggregate and return as literals (so year partitions
    prune); the pairing is one aggregate per area, which reuses the panel's partitioning by area.
    """
    e, n, p = spec.entity, spec.name, spec.period
    named = scored.where(F.col(n).isNotNull())
    bounds = named.agg(F.min(p).alias("first"), F.max(p).alias("last")).first()
    if bounds["first"] is None:
        empty = named.where(F.lit(False))
        return empty.select(e, n, *[F.col("score").alias(c) for c in ("score_start", "score_end", "improvement")])
    first, last = F.lit(bounds["first"]), F.lit(bounds["last"])
    ends = named.where((F.col(p) == first) | (F.col(p) == last))
    pairs = ends.groupBy(e).agg(
        F.max(F.when(F.col(p) == first, F.col("score"))).alias("score_start"),
        F.max(F.when(F.col(p) == last, F.col("score"))).alias("score_end"),
        F.max(F.when(F.col(p) == last, F.col(n))).alias(n),
        F.count_if(F.col(p) == first).alias("_has_start"),
        F.count_if(F.col(p) == last).alias("_has_end"),
    )
    return pairs.where((F.col("_has_start") > 0) & (F.col("_has_end") > 0)).select(
        e,
        n,
        "score_start",
        "score_end",
        round_half_even(F.col("score_end") - F.col("score_start"), 2).alias("improvement"),
    )


def top_movers(scored: DataFrame, n: int = 10, rank_by: str = "improvement", spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The ``n`` areas with the largest ``rank_by`` (improvement or score_end), ties by code."""
    return endpoint_changes(scored, spec).orderBy(F.col(rank_by).desc(), F.col(spec.entity).asc()).limit(n)
