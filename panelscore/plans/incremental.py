"""Folding newly landed indicator pages into the stored facts, followed by a rescore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.areas import area_dimension
from panelscore.operators.panel import assert_unique_key, current_versions, drop_all_null_rows
from panelscore.plans.flows import score_fact_from, scored_from_clean
from panelscore.plans.pipelines import write_scores_and_movers
from panelscore.plans.warehouse import Warehouse
from panelscore.sources import pages as page_ops
from panelscore.spec import DEFAULT_SPEC, PanelSpec


def merge_new_values(facts: DataFrame, observations: DataFrame, catalog: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stored facts with new observations folded in: one row per area and year in either.

    A feature takes its new value unless a stored value was loaded after that value was fetched.
    The stored name stays; a missing one comes from the first indicator, in catalogue order, that
    has one. A row's ``loaded_at`` moves up to the newest value it took; ``value_dates`` keeps the date
    of each feature apart, so that a value landing late is held against the one it would replace, not
    against a newer one of another feature. A rerun with the same observations changes nothing.
    """
    positions = F.broadcast(catalog.select("indicator", "position"))
    newest = [
        F.max(F.when(F.col("indicator") == f, F.struct("fetched_at", "value"))).alias(f"new_{f}") for f in spec.features
    ]
    name = F.min(F.when(F.col("country_name").isNotNull(), F.struct("position", "country_name")))
    new = observations.join(positions, "indicator").groupBy(
        F.col("country_code").alias(spec.entity), F.col("year").alias(spec.period)
    ).agg(*newest, name.getField("country_name").alias("new_name"))

    dated = "value_dates" in facts.columns

    def stored_date(f: str):
        if not dated:
            return F.col("loaded_at")
        return F.when(F.col("value_dates").isNull(), F.col("loaded_at")).otherwise(F.col(f"value_dates.{f}"))

    def taken(f: str):
        stored_later = F.col(f).isNotNull() & (stored_date(f) > F.col(f"new_{f}.fetched_at"))
        return F.col(f"new_{f}").isNotNull() & ~F.coalesce(stored_later, F.lit(False))

    stored = current_versions(facts, spec, keep_version=True, carried=("value_dates",) if dated else ())
    merged = stored.join(new, spec.keys, "full")
    return merged.select(
        spec.entity,
        F.coalesce(spec.name, "new_name").alias(spec.name),
        spec.period,
        *[F.when(taken(f), F.col(f"new_{f}.value")).otherwise(F.col(f)).alias(f) for f in spec.features],
        F.greatest("loaded_at", *[F.when(taken(f), F.col(f"new_{f}.fetched_at")) for f in spec.features]).alias("loaded_at"),
        F.struct(*[F.when(taken(f), F.col(f"new_{f}.fetched_at")).otherwise(stored_date(f)).alias(f) for f in spec.features]).alias("value_dates"),
    )


def fold_in_pages(
    spark: SparkSession,
    facts: DataFrame,
    pages: DataFrame,
    catalog: DataFrame,
    area_records: DataFrame,
    warehouse_root: str,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Merge landed pages into the facts, rescore, and replace the stored tables.

    Writes ``panel_facts`` (merged, gaps left open), ``page_quarantine``, ``fact_scores`` and
    ``most_improved``; returns the stored scores. ``facts`` must not be read from the same
    warehouse, as its table is replaced.
    """
    wh = Warehouse(spark, warehouse_root)
    merged = drop_all_null_rows(merge_new_values(facts, page_ops.ingest_pages(pages, catalog), catalog, spec), spec.features)
    merged = merged.persist()
    assert_unique_key(merged, spec.keys, "merged panel")
    wh.replace("page_quarantine", page_ops.page_quarantine(pages))
    wh.replace("panel_facts", merged)
    merged.unpersist()
    panel = wh.read("panel_facts").drop("loaded_at", "value_dates")
    scored = scored_from_clean(panel, area_dimension(area_records), spec)
    write_scores_and_movers(wh, score_fact_from(scored, spec=spec).fact, spec, replace=True)
    return wh.read("fact_scores")
