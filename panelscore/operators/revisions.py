"""The observation log: current values, merges with new fetches, and the wide alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.spec import DEFAULT_SPEC, PanelSpec

OBS_KEYS = ["indicator", "country_code", "year"]


def valid_observations(obs: DataFrame) -> DataFrame:
    """Rows with a real value (not NULL or NaN) and a non-empty area code; zero is kept."""
    return obs.where(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.col("country_code") != F.lit(""))
    )


def current_observations(obs: DataFrame) -> DataFrame:
    """Current value of each (indicator, area, year): greatest fetch time, then fetch id.

    A struct maximum is a mergeable aggregate, so revisions of a hot key (the world aggregate is
    polled by every campaign) collapse map-side before the shuffle. A later NULL never erases
    an earlier value because invalid rows are dropped first.
    """
    best = valid_observations(obs).groupBy(*OBS_KEYS).agg(
        F.max(F.struct("fetched_at", "fetch_id", "country_name", "value")).alias("_r")
    )
    return best.select(
        "indicator",
        "country_code",
        F.col("_r.country_name").alias("country_name"),
        "year",
        F.col("_r.value").alias("value"),
        F.col("_r.fetched_at").alias("fetched_at"),
    )


def merge_observations(old_state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: per key the later fetch time wins, the new row on equal times.

    A union reduced by key replaces a full outer join: one shuffle, combined map-side.
    """
    cols = ["indicator", "country_code", "country_name", "year", "value", "fetched_at"]
    tagged = old_state.select(*cols, F.lit(0).alias("_src")).unionByName(new_rows.select(*cols, F.lit(1).alias("_src")))
    best = tagged.groupBy(*OBS_KEYS).agg(F.max(F.struct("fetched_at", "_src", "country_name", "value")).alias("_r"))
    return best.select(
        "indicator",
        "country_code",
        F.col("_r.country_name").alias("country_name"),
        "year",
        F.col("_r.value").alias("value"),
        F.col("_r.fetched_at").alias("fetched_at"),
    )


def align_panel(
    current: DataFrame, catalog: DataFrame, spec: PanelSpec = DEFAULT_SPEC, fill_names: bool = False
) -> DataFrame:
    """Pivot current observations into one row per (area, year) with one column per feature.

    The name comes from the first indicator, in catalogue order, that has any rows at all (its
    row for that area-year, else NULL); with ``fill_names`` it comes from the first indicator
    with a non-NULL name for that area-year. A feature without rows is an all-NULL column.
    """
    pos = F.broadcast(catalog.select("indicator", F.col("position").cast("int").alias("_pos")))
    obs = current.join(pos, "indicator")
    feats = list(spec.features)
    aggs = [F.max(F.when(F.col("indicator") == F.lit(f), F.col("value"))).alias(f) for f in feats]
    if fill_names:
        named = F.when(F.col("country_name").isNotNull(), F.struct("_pos", "country_name"))
        aggs.append(F.min(named).getField("country_name").alias(spec.name))
        wide = obs.groupBy(F.col("country_code").alias(spec.entity), F.col("year").alias(spec.period)).agg(*aggs)
    else:
        first_pos = obs.select(F.min("_pos")).scalar()
        aggs.append(F.max(F.when(F.col("_pos") == first_pos, F.col("country_name"))).alias(spec.name))
        wide = obs.groupBy(F.col("country_code").alias(spec.entity), F.col("year").alias(spec.period)).agg(*aggs)
    return wide.select(spec.entity, spec.name, spec.period, *feats)


def align_latest(
    rows: DataFrame,
    catalog: DataFrame,
    order_cols: list[str],
    spec: PanelSpec = DEFAULT_SPEC,
    fill_names: bool = False,
) -> DataFrame:
    """Newest revision per indicator and the wide pivot in one aggregate keyed by (area, year).

    ``rows`` are valid long observations (indicator, country_code, country_name, year, value plus
    the ``order_cols`` that rank revisions, newest largest). For each indicator the maximum of a
    struct led by ``order_cols`` picks its current row; it combines map-side, so the observation
    log is shuffled once and revisions of a hot key collapse before the shuffle. Names follow
    the rules of :func:`align_panel`; catalogue positions are a fixed lookup of the indicators.
    """
    feats = list(spec.features)
    positions = {r["indicator"]: int(r["position"]) for r in catalog.select("indicator", "position").collect()}
    by_position = sorted((f for f in feats if f in positions), key=lambda f: positions[f])
    slot = {f: f"_r{i}" for i, f in enumerate(feats)}
    rev = F.struct(*[F.col(c) for c in order_cols], F.col("country_name"), F.col("value"))
    wide = rows.groupBy(F.col("country_code").alias(spec.entity), F.col("year").alias(spec.period)).agg(
        *[F.max(F.when(F.col("indicator") == F.lit(f), rev)).alias(slot[f]) for f in feats]
    )
    if fill_names:
        name = F.coalesce(*[F.col(f"{slot[f]}.country_name") for f in by_position]) if by_position else F.lit(None)
    else:
        present = rows.where(F.col("indicator").isin(by_position)).select("indicator").distinct().collect()
        have = {r["indicator"] for r in present}
        first = next((f for f in by_position if f in have), None)
        name = F.col(f"{slot[first]}.country_name") if first else F.lit(None)
    return wide.select(
        spec.entity,
        name.cast("string").alias(spec.name),
        spec.period,
        *[F.col(f"{slot[f]}.value").alias(f) for f in feats],
    )
