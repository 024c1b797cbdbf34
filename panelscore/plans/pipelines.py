"""End-to-end runs: first ingest and score, five-feature rescore, and the report refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.areas import area_dimension
from panelscore.operators.movers import top_movers
from panelscore.operators.panel import assert_unique_key, clean_panel, completeness_of, drop_all_null_rows
from panelscore.operators.revisions import align_latest
from panelscore.operators.selection import selected_rows
from panelscore.plans import charts, dashboard, reports
from panelscore.plans.flows import score_fact_from, scored_from_clean
from panelscore.plans.warehouse import Warehouse
from panelscore.sources import pages as page_ops
from panelscore.spec import DEFAULT_SPEC, FEATURES, FIRST_YEAR, FIVE_FEATURES, LAST_YEAR, PanelSpec

KEY = ["country_code", "year"]


def write_scores_and_movers(wh: Warehouse, fact: DataFrame, spec: PanelSpec, replace: bool) -> None:
    assert_unique_key(fact, KEY, "score fact")
    (wh.replace if replace else wh.append)("fact_scores", fact)
    stored = wh.read("fact_scores")
    movers = top_movers(stored, 10, "improvement", spec)
    (wh.replace if replace else wh.append)("most_improved", movers)


def full_ingest_and_score(
    spark: SparkSession,
    pages: DataFrame,
    catalog: DataFrame,
    area_records: DataFrame,
    warehouse_root: str,
    spec: PanelSpec = DEFAULT_SPEC,
    method: str = "kmeans",
) -> DataFrame:
    """Landed pages and catalogue records to a rebuilt star schema with scores and segments.

    Steps: recreate the five tables; quarantine unusable pages; parse every counting page into
    stored long observations and align them wide, one row per area and year; load the area
    dimension (first record wins), the year dimension and the raw panel (partitioned by year);
    score on the features that have values, segment the latest year, write scores and movers;
    export the raw panel and scores as CSV. Returns the stored score fact.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.reset()
    wh.replace("page_quarantine", page_ops.page_quarantine(pages))
    wh.replace("page_records", page_ops.page_records(page_ops.counting_copies(pages), catalog))
    records = wh.read("page_records")
    panel = drop_all_null_rows(align_latest(records, catalog, ["fetched_at", "page_id"], spec), spec.features)
    wh.insert_ignore("dim_country", area_dimension(area_records), ["code"])
    wh.append("dim_year", spark.range(FIRST_YEAR, LAST_YEAR + 1).select(F.col("id").cast("int").alias("year")))
    wh.append("fact_economic", panel)
    raw = wh.read("fact_economic")
    wh.export_csv("raw_panel", raw)
    scored = scored_from_clean(raw, wh.read("dim_country"), spec)
    fact = score_fact_from(scored, method, spec).fact
    write_scores_and_movers(wh, fact, spec, replace=False)
    wh.export_csv("scores", wh.read("fact_scores"))
    return wh.read("fact_scores")


def rescore_five_features(
    spark: SparkSession,
    panel_facts: DataFrame,
    area_records: DataFrame,
    warehouse_root: str,
    spec: PanelSpec = DEFAULT_SPEC,
    method: str = "kmeans",
) -> DataFrame:
    """Rescore stored wide facts with the five-feature preset and replace scores and movers.

    Output tables are created only if absent; the score and movers tables are replaced, so a
    second run leaves the same tables. The corruption indicator passes through as stored.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.ensure(["fact_scores", "most_improved"])
    clean = clean_panel(panel_facts, spec).persist()
    assert_unique_key(clean, KEY, "clean panel")
    scored = scored_from_clean(clean, area_dimension(area_records), spec, FIVE_FEATURES)
    fact = score_fact_from(scored, method, spec).fact
    write_scores_and_movers(wh, fact, spec, replace=True)
    clean.unpersist()
    wh.export_csv("scores", wh.read("fact_scores"))
    wh.export_csv("most_improved", wh.read("most_improved"))
    return wh.read("fact_scores")


def refresh_reports(
    spark: SparkSession,
    warehouse_root: str,
    selections: DataFrame,
    spec: PanelSpec = DEFAULT_SPEC,
    parallel_writes: int = 4,
) -> DataFrame:
    """Recompute every report, chart dataset and dashboard measure from the stored tables.

    Reads ``fact_scores`` and ``most_improved`` once each, writes each dataset to
    ``reports/<name>`` and returns one row per dataset with its row count. Completeness is
    reported where the warehouse also holds the raw panel, ``fact_economic``.
    """
    wh = Warehouse(spark, warehouse_root)
    fact = wh.read("fact_scores").persist()
    movers = wh.read("most_improved").persist()
    latest = fact.select(F.max(spec.period)).first()[0]
    if latest is None:
        raise ValueError("the score table is empty")
    rows = selected_rows(fact, selections, spec)
    feats = [f for f in FEATURES if f in fact.columns]
    datasets = {
        "latest_ranking": reports.latest_ranking(fact, latest, spec),
        "region_summary": reports.region_summary(fact, latest, spec),
        "yearly_trend": reports.yearly_trend(fact, spec),
        "segment_summary": reports.segment_summary(fact, latest, spec),
        "top_improvers": reports.top_improvers(movers, spec),
        "bottom_quartile": reports.bottom_quartile(fact, latest, spec),
        "top_by_gdp": reports.top_by_gdp(fact, latest, 30, spec),
        "income_summary": reports.income_summary(fact, latest, spec),
        "segment_feature_profile": reports.segment_feature_profile(fact, latest, feats, spec),
        "score_distribution": charts.score_distribution(spark, fact, latest, 30, spec),
        "segment_means": charts.segment_means(fact, latest, spec),
        "improver_bars": charts.improver_bars(movers, spec),
        "trend_line": reports.trend_line(fact, spec),
        "feature_correlation": charts.feature_correlation(fact, [*feats, "score"]),
        "segment_shares": charts.segment_shares(fact, latest, spec),
        "before_after": reports.before_after(movers, spec),
        "max_gain": movers.agg(F.max("improvement").alias("max_improvement")),
        "region_trends": reports.region_trends(fact, spec),
        "country_means": dashboard.country_means(rows, spec),
        "score_bins": dashboard.score_bins(rows),
        "segment_row_counts": dashboard.segment_row_counts(rows),
        "segment_means_sliced": dashboard.segment_means_sliced(rows),
        "gdp_score_points": dashboard.gdp_score_points(rows, spec),
        "income_by_segment": dashboard.income_by_segment(rows),
        "country_trends": dashboard.country_trends(rows, spec),
        "kpi_global_average": dashboard.kpi_global_average(rows, selections),
        "kpi_countries_tracked": dashboard.kpi_countries_tracked(rows, selections, spec),
        "kpi_yoy_change": dashboard.kpi_yoy_change(fact, selections, spec),
        "kpi_top_country": dashboard.kpi_top_country(rows, selections, spec),
    }
    if wh.exists("fact_economic"):
        datasets["completeness"] = completeness_of(wh.read("fact_economic"), spec)

    def write(item):
        name, df = item
        path = f"{wh.root}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, path

    # The datasets are independent jobs over the same persisted tables; submitting several at
    # once keeps the cluster busy while each one's small final stages run.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = list(pool.map(write, datasets.items()))
    fact.unpersist()
    movers.unpersist()
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, path in written
    ]
    return reduce(DataFrame.unionByName, counts)
