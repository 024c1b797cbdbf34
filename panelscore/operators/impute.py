"""Gap filling: each entity's own median first, then each feature's panel-wide median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.operators.order_stats import exact_medians
from panelscore.spec import DEFAULT_SPEC, PanelSpec


def impute_entity_median(panel: DataFrame, features: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fill each gap with the exact median of that feature over the same entity's other years.

    A window per entity holds one row per period, so its buffer is bounded by the number of
    periods; present values are unchanged and an entity with no value stays NULL.
    """
    w = Window.partitionBy(spec.entity)
    return panel.withColumns({f: F.coalesce(F.col(f), F.median(f).over(w)) for f in features})


def feature_medians(
    panel: DataFrame, features: list[str], counts: dict[str, int] | None = None
) -> dict[str, float | None]:
    """Exact panel-wide median of each feature, found without a single-buffer aggregate."""
    if not features:
        return {}
    long_df = panel.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("s")
    ).select("s.feature", "s.value")
    return exact_medians(long_df, "feature", "value", counts=counts)


def gap_counts(panel: DataFrame, features: list[str]) -> tuple[int, dict[str, int]]:
    """Row count and NULL count per feature, in one aggregate."""
    row = panel.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    return int(row["_rows"]), {f: int(row[f]) for f in features}


def impute_global_median(panel: DataFrame, features: list[str]) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill what the entity fill left with each feature's median over all rows after that fill.

    Features with no gaps left need no median, so only the others are computed. A feature that
    is NULL everywhere stays NULL.
    """
    _, gaps = gap_counts(panel, features)
    need = [f for f in features if gaps[f] > 0]
    medians = feature_medians(panel, need)
    fills = {f: F.coalesce(F.col(f), F.lit(medians[f]).cast("double")) for f in need if medians.get(f) is not None}
    return (panel.withColumns(fills) if fills else panel), medians
