"""The composite score: entity and global median fill, min-max scaling and PCA weights.

Weights, ranges and medians are fitted on all periods pooled, so scores compare across years.
Only fitted parameters (a handful of numbers per feature) reach the driver; they return to the
plan as literals, so scoring itself is one narrow projection inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions import round_half_even
from panelscore.operators.impute import feature_medians, impute_entity_median
from panelscore.operators.pca import Moments, PcaFit, fit_pca
from panelscore.spec import DEFAULT_SPEC, PanelSpec


@dataclass
class ScoredPanel:
    """A scored panel and what was fitted to produce it."""

    df: DataFrame
    imputed: DataFrame
    fit: PcaFit
    features: list[str]
    medians: dict[str, float | None]

    @property
    def first_year(self) -> int:
        return int(self.fit.extras["_first_period"])

    @property
    def latest_year(self) -> int:
        return int(self.fit.extras["_latest_period"])


def scaled_column(fit: PcaFit, f: str) -> Column:
    """(x - min) / (max - min); a constant feature scales to 0."""
    lo, hi = fit.mins[f], fit.maxs[f]
    if hi == lo:
        return F.when(F.col(f).isNotNull(), F.lit(0.0))
    return (F.col(f) - F.lit(lo)) / F.lit(hi - lo)


def score_column(fit: PcaFit) -> Column:
    """100 times the weighted sum of scaled features, summed in feature order, rounded half-even."""
    weights = fit.weights
    total = None
    for f in fit.features:
        term = scaled_column(fit, f) * F.lit(weights[f])
        total = term if total is None else total + term
    return round_half_even(total * F.lit(100.0), 2)


@dataclass
class Imputation:
    imputed: DataFrame
    present: list[str]
    medians: dict[str, float | None]
    moments: Moments
    first_period: int
    latest_period: int


def impute_panel(clean: DataFrame, score_features: list[str], spec: PanelSpec = DEFAULT_SPEC) -> Imputation:
    """Entity then global median fill of the scoring features, plus the filled data's moments.

    One pass over the entity-filled panel (persisted, since every fitting pass reads it) yields
    counts, gaps, sums, extremes and the period range; the moments of the fully filled columns
    follow from those and the medians, so no pass over the filled data is needed for them.
    """
    entity_filled = impute_entity_median(clean, score_features, spec).persist(StorageLevel.MEMORY_AND_DISK)
    row = entity_filled.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(spec.period).alias("_p0"),
        F.max(spec.period).alias("_p1"),
        *[F.count(f).alias(f"_n_{f}") for f in score_features],
        *[F.sum(f).alias(f"_s_{f}") for f in score_features],
        *[F.min(f).alias(f"_lo_{f}") for f in score_features],
        *[F.max(f).alias(f"_hi_{f}") for f in score_features],
    ).first()
    rows = int(row["_rows"])
    present = [f for f in score_features if row[f"_n_{f}"] > 0]
    if not present:
        raise ValueError("no feature has any value, so nothing can be scored")
    need = [f for f in present if row[f"_n_{f}"] < rows]
    medians = feature_medians(entity_filled, need, counts={f: int(row[f"_n_{f}"]) for f in need})
    means, mins, maxs = {}, {}, {}
    for f in present:
        n_f, total, lo, hi = int(row[f"_n_{f}"]), float(row[f"_s_{f}"]), float(row[f"_lo_{f}"]), float(row[f"_hi_{f}"])
        if f in need:
            m = medians[f]
            total += (rows - n_f) * m
            lo, hi = min(lo, m), max(hi, m)
        means[f], mins[f], maxs[f] = total / rows, lo, hi
    fills = {f: F.coalesce(F.col(f), F.lit(medians[f]).cast("double")) for f in need}
    imputed = entity_filled.withColumns(fills) if fills else entity_filled
    return Imputation(
        imputed=imputed,
        present=present,
        medians=medians,
        moments=Moments(n=rows, means=means, mins=mins, maxs=maxs),
        first_period=int(row["_p0"]),
        latest_period=int(row["_p1"]),
    )


def score_panel(
    clean: DataFrame,
    dimension: DataFrame | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    score_features: tuple[str, ...] | list[str] | None = None,
) -> ScoredPanel:
    """Score every clean-panel row; features outside ``score_features`` pass through as stored.

    ``dimension`` (code, name, region, income_level) adds region and income level by exact code;
    rows whose code it lacks keep NULL there.
    """
    score_features = list(score_features or spec.features)
    imp = impute_panel(clean, score_features, spec)
    fit = fit_pca(imp.imputed, imp.present, imp.moments)
    fit.extras.update({"_first_period": imp.first_period, "_latest_period": imp.latest_period})
    scored = imp.imputed.withColumn("score", score_column(fit))
    if dimension is not None:
        dim = dimension.select(F.col("code").alias(spec.entity), F.col("region"), F.col("income_level"))
        scored = scored.join(dim, spec.entity, "left")
    else:
        scored = scored.withColumns({"region": F.lit(None).cast("string"), "income_level": F.lit(None).cast("string")})
    cols = [spec.entity, spec.name, "region", "income_level", spec.period, *spec.features, "score"]
    return ScoredPanel(df=scored.select(*cols), imputed=imp.imputed, fit=fit, features=imp.present, medians=imp.medians)
