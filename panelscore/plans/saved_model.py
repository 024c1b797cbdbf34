"""A stored scoring model: fitted once, then applied to new rows so that scores stay comparable.

Two tables hold it: ``features`` (global median, range and weight of each scored feature) and
``medians`` (each area's own median of each feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions import round_half_even
from panelscore.operators.impute import feature_medians
from panelscore.operators.panel import drop_all_null_rows
from panelscore.operators.pca import fit_pca
from panelscore.operators.scoring import impute_panel
from panelscore.spec import DEFAULT_SPEC, PanelSpec


def save_model(clean: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Fit the composite score on a clean panel and store the model under ``path``."""
    imputation = impute_panel(clean, list(spec.features), spec)
    fit = fit_pca(imputation.imputed, imputation.present, imputation.moments)
    # Features without gaps needed no median for the fit, but new rows may lack them.
    gapless = [f for f in fit.features if f not in imputation.medians]
    medians = imputation.medians | feature_medians(imputation.imputed, gapless)
    rows = [(f, medians[f], fit.mins[f], fit.maxs[f], fit.weights[f]) for f in fit.features]
    schema = "feature string, median double, low double, high double, weight double"
    clean.sparkSession.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/features")
    own = clean.groupBy(spec.entity).agg(*[F.median(f).alias(f) for f in fit.features])
    own.write.mode("overwrite").parquet(f"{path}/medians")


def score_with_model(panel: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Score a wide panel with the model stored under ``path``.

    A gap takes the area's own median, else the global one. Values outside the model's range are
    not clipped, so scores may leave 0 to 100. Rows without any of the model's features are left out.
    """
    read = panel.sparkSession.read
    stored = {r["feature"]: r for r in read.parquet(f"{path}/features").collect()}
    model = [stored[f] for f in spec.features if f in stored]
    medians = read.parquet(f"{path}/medians")
    own = medians.select(spec.entity, *[F.col(m["feature"]).alias(f"own_{m['feature']}") for m in model])
    total = F.lit(0.0)
    for m in model:
        value = F.coalesce(m["feature"], f"own_{m['feature']}", F.lit(m["median"]))
        if m["high"] > m["low"]:
            total = total + (value - m["low"]) / (m["high"] - m["low"]) * m["weight"]
    rows = drop_all_null_rows(panel, [m["feature"] for m in model]).join(own, spec.entity, "left")
    return rows.select(spec.entity, spec.name, spec.period, round_half_even(total * 100.0, 2).alias("score"))
