"""Wide-panel hygiene: current versions, NaN as NULL, empty rows, completeness and key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions import nan_to_null
from panelscore.functions.expressions import sort_bounded
from panelscore.spec import DEFAULT_SPEC, MISSING_COLUMNS, PanelSpec


def any_present(features: tuple[str, ...] | list[str]) -> Column:
    """True when at least one of the features is non-NULL."""
    return reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in features])


def drop_all_null_rows(df: DataFrame, features: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop a row only when every selected feature is missing."""
    return df.where(any_present(features))


def current_versions(
    panel_facts: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
    version_col: str = "loaded_at",
    keep_version: bool = False,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (entity, period): its row with the greatest load time, NaN read as NULL.

    Rows tied on the load time are copies, so the maximum of a struct led by the load time picks
    the current version. The maximum is combined map-side before the shuffle, so exact copies or
    restatements of one hot key collapse where they are read instead of piling into one task;
    afterwards an entity holds at most one row per period. ``carried`` columns come along.
    """
    e, n, p = spec.entity, spec.name, spec.period
    feats = list(spec.features)
    rows = panel_facts.select(
        e, p, F.struct(F.col(version_col), F.col(n), *[nan_to_null(f).alias(f) for f in feats], *carried).alias("_v")
    )
    latest = rows.groupBy(e, p).agg(F.max("_v").alias("_v"))
    kept = [*feats, *([version_col] if keep_version else []), *carried]
    return latest.select(e, F.col(f"_v.{n}").alias(n), p, *[F.col(f"_v.{f}").alias(f) for f in kept])


def clean_panel(panel_facts: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Current, scoreable rows: one per entity and period, NaN as NULL, all-empty rows dropped."""
    return drop_all_null_rows(current_versions(panel_facts, spec), spec.features)


def completeness(panel_facts: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per period: current rows and the NULLs of each feature, before any imputation."""
    current = current_versions(panel_facts, spec)
    return completeness_of(current, spec)


def completeness_of(current: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(f).isNull()).alias(MISSING_COLUMNS.get(f, f"missing_{f}")) for f in spec.features]
    return sort_bounded(current.groupBy(spec.period).agg(*aggs), spec.period)


def key_violations(
    panel_facts: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
    version_col: str = "loaded_at",
    keep_version: bool = False,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Entity-periods stored more than once: row count and number of distinct load times."""
    e, p = spec.entity, spec.period
    per_version = panel_facts.groupBy(e, p, version_col).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(e, p)
        .agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("n") > 1)
    )


def assert_unique_key(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise before a write when a key repeats."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(5).collect()
    if dup:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
        raise ValueError(f"{what}: key {keys} repeats, e.g. {sample}")


def feature_value_counts(df: DataFrame, features: tuple[str, ...] | list[str]) -> dict[str, int]:
    """Non-NULL count of each feature, NaN as NULL, in one aggregate (one number per feature)."""
    row = df.agg(*[F.count(nan_to_null(f)).alias(f) for f in features]).first()
    return {f: int(row[f]) for f in features}


def present_features(df: DataFrame, features: tuple[str, ...] | list[str]) -> list[str]:
    """The features with at least one value, in the given order."""
    counts = feature_value_counts(df, features)
    return [f for f in features if counts[f] > 0]


def available_features(panel_facts: DataFrame, catalog: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Feature columns with at least one value anywhere in the stored panel, with their position."""
    counts = panel_facts.agg(*[F.count(nan_to_null(f)).alias(f) for f in spec.features])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("n")) for f in spec.features])
        ).alias("s")
    ).select("s.*")
    return (
        stacked.where(F.col("n") > 0)
        .join(catalog.select(F.col("indicator").alias("feature"), "position"), "feature")
        .select("feature", F.col("position").cast("int"))
    )
