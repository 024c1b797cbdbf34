"""The scoring flow from stored tables: clean panel, scored panel, segments and score fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.areas import area_dimension
from panelscore.operators.panel import clean_panel, drop_all_null_rows
from panelscore.operators.scoring import ScoredPanel, scaled_column, score_panel
from panelscore.operators.segments import (
    kmeans_labels,
    latest_points,
    order_segments,
    propagate_segments,
    quantile_kmeans_labels,
)
from panelscore.sources import read_table
from panelscore.spec import DEFAULT_SPEC, PanelSpec


@dataclass
class ScoreFact:
    """The score fact (scored panel with segments) and the pieces it was built from."""

    scored: ScoredPanel
    labels: DataFrame
    ordered: DataFrame
    fact: DataFrame


def stored_clean_panel(spark: SparkSession, tables_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return clean_panel(read_table(spark, tables_dir, "panel_facts"), spec)


def stored_area_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_dimension(read_table(spark, tables_dir, "area_records"))


def scored_from_clean(
    clean: DataFrame,
    dimension: DataFrame | None,
    spec: PanelSpec = DEFAULT_SPEC,
    score_features: tuple[str, ...] | None = None,
    known_only: bool = False,
) -> ScoredPanel:
    """Score a clean panel; ``known_only`` first keeps only codes the dimension holds."""
    feats = tuple(score_features or spec.features)
    if feats != tuple(spec.features):
        clean = drop_all_null_rows(clean, feats)
    if known_only and dimension is not None:
        clean = clean.join(dimension.select(F.col("code").alias(spec.entity)), spec.entity, "left_semi")
    return score_panel(clean, dimension, spec, feats)


def stored_scored_panel(
    spark: SparkSession,
    tables_dir: str,
    spec: PanelSpec = DEFAULT_SPEC,
    score_features: tuple[str, ...] | None = None,
    known_only: bool = False,
) -> ScoredPanel:
    """The scored panel from stored wide facts and the area catalogue."""
    clean = stored_clean_panel(spark, tables_dir, spec)
    dim = stored_area_dimension(spark, tables_dir)
    return scored_from_clean(clean, dim, spec, score_features, known_only)


def point_columns(scored: ScoredPanel, scaled: bool = False) -> tuple[DataFrame, list[str]]:
    """Latest-year clustering points: imputed features (or their 0-1 scaled form) plus score."""
    cols = list(scored.features) + ["score"]
    latest = latest_points(scored.df, cols, scored.latest_year)
    if scaled:
        fit = scored.fit
        latest = latest.withColumns({f: scaled_column(fit, f) for f in scored.features}).withColumn(
            "score", F.col("score") / F.lit(100.0)
        )
    return latest, cols


def segment_labels(scored: ScoredPanel, method: str = "kmeans", spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw latest-year cluster labels by ``method``: kmeans, quantile or scaled."""
    points, cols = point_columns(scored, scaled=(method == "scaled"))
    if method == "quantile":
        order = [c for c in ("gdp_per_capita_usd",) if c in cols]
        return quantile_kmeans_labels(points, cols, [*order, spec.entity], spec)
    return kmeans_labels(points, cols, spec)


def score_fact_from(scored: ScoredPanel, method: str = "kmeans", spec: PanelSpec = DEFAULT_SPEC) -> ScoreFact:
    labels = segment_labels(scored, method, spec)
    latest_scores = scored.df.where(F.col(spec.period) == F.lit(scored.latest_year))
    ordered = order_segments(labels, latest_scores, spec)
    fact = propagate_segments(scored.df, ordered, spec)
    return ScoreFact(scored=scored, labels=labels, ordered=ordered, fact=fact)


def stored_score_fact(
    spark: SparkSession,
    tables_dir: str,
    spec: PanelSpec = DEFAULT_SPEC,
    method: str = "kmeans",
    score_features: tuple[str, ...] | None = None,
) -> ScoreFact:
    return score_fact_from(stored_scored_panel(spark, tables_dir, spec, score_features), method, spec)
