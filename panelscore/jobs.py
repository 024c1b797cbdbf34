"""Runnable jobs: each takes a SparkSession and a folder of stored tables and returns a DataFrame.

The folder holds one Parquet dataset per table (``panel_facts.parquet``, ``area_records.parquet``,
``indicator_obs.parquet``, ``series_pages.parquet``, ``indicator_catalog.parquet``,
``dashboard_selections.parquet``). Fitting steps (medians, ranges, components, clusters) run as
Spark jobs when a job is called; the returned DataFrame is lazy and runs when an action is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators import panel as panel_ops
from panelscore.operators.areas import area_dimension
from panelscore.operators.impute import impute_entity_median
from panelscore.operators.movers import top_movers
from panelscore.operators.order_stats import group_quantiles
from panelscore.operators.revisions import align_latest, current_observations, valid_observations
from panelscore.operators.scoring import impute_panel, scaled_column
from panelscore.operators.ids import dense_ids
from panelscore.operators.selection import selected_rows
from panelscore.plans import charts, dashboard, reports
from panelscore.plans.flows import (
    score_fact_from,
    segment_labels,
    stored_area_dimension,
    stored_clean_panel,
    stored_score_fact,
    stored_scored_panel,
)
from panelscore.sources import pages as page_ops
from panelscore.sources import read_table
from panelscore.spec import DEFAULT_SPEC, FEATURES, FIVE_FEATURES

SPEC = DEFAULT_SPEC


# ---- panel hygiene ---------------------------------------------------------------------------


def clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, scoreable rows of the stored wide panel."""
    return stored_clean_panel(spark, tables_dir)


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: current rows and missing values of each indicator, before imputation."""
    return panel_ops.completeness(read_table(spark, tables_dir, "panel_facts"))


def panel_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-years stored more than once in the wide panel."""
    return panel_ops.key_violations(read_table(spark, tables_dir, "panel_facts"))


def available_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators with at least one stored value, with their catalogue position."""
    return panel_ops.available_features(
        read_table(spark, tables_dir, "panel_facts"), read_table(spark, tables_dir, "indicator_catalog")
    )


def surrogate_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 1..n over the clean panel in (code, year) order, the order rows are inserted."""
    clean = stored_clean_panel(spark, tables_dir).select("country_code", "year")
    return dense_ids(clean, ["country_code", "year"]).select("id", "country_code", "year")


def fact_load_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with newly landed area-years appended; ids go on after the highest one in use."""
    from panelscore.plans.fact_loads import FactLoads
    from panelscore.session import run_folder

    loads = FactLoads(spark, run_folder(spark, "facts"))
    loads.append(stored_clean_panel(spark, tables_dir))
    catalog = read_table(spark, tables_dir, "indicator_catalog")
    copies = page_ops.counting_copies(read_table(spark, tables_dir, "series_pages"))
    loads.append(align_latest(page_ops.page_records(copies, catalog), catalog, ["fetched_at", "page_id"]))
    return loads.rows().withColumn("appended", F.col("load") > 0).drop("load")


# ---- imputation, scaling and weights ---------------------------------------------------------


def country_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean panel with each area's gaps filled by its own median over all years."""
    return impute_entity_median(stored_clean_panel(spark, tables_dir), list(FEATURES))


def global_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean panel after the area fill and then the panel-wide median fill."""
    imp = impute_panel(stored_clean_panel(spark, tables_dir), list(FEATURES))
    return imp.imputed.select("country_code", "country_name", "year", *FEATURES)


def minmax_scaled_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed features scaled to 0..1 over all rows and years pooled."""
    scored = stored_scored_panel(spark, tables_dir)
    fit = scored.fit
    cols = {f: (scaled_column(fit, f) if f in fit.features else F.lit(None).cast("double")) for f in FEATURES}
    return scored.imputed.select("country_code", "year", *[c.alias(f) for f, c in cols.items()])


def pca_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute loadings and explained variance ratios of the pooled scaled features."""
    return stored_scored_panel(spark, tables_dir).fit.components_frame(spark)


def pca_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite-score weight of each feature with any value."""
    return stored_scored_panel(spark, tables_dir).fit.weights_frame(spark)


def five_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights under the preset that leaves out the corruption indicator."""
    return stored_scored_panel(spark, tables_dir, score_features=FIVE_FEATURES).fit.weights_frame(spark)


# ---- scores, segments and movers -------------------------------------------------------------


def composite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0-100 composite score of every clean-panel row, with area attributes."""
    return stored_scored_panel(spark, tables_dir).df


def known_area_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores fitted only on areas in the catalogue, aggregates left out before fitting."""
    return stored_scored_panel(spark, tables_dir, known_only=True).df


def area_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area dimension: catalogue records flattened, aggregates dropped, first fetch wins.

    Loaded into a stored ``dim_country``, to which only codes that it lacks are appended; the
    stored table is returned.
    """
    from panelscore.plans.warehouse import Warehouse
    from panelscore.session import run_folder

    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    wh.insert_ignore("dim_country", stored_area_dimension(spark, tables_dir), ["code"])
    return wh.read("dim_country")


def catalogue_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area dimension from landed catalogue responses, the earliest page with an area winning.

    Page copies without usable records go to a quarantine table, for refetching.
    """
    from panelscore.plans.warehouse import Warehouse
    from panelscore.session import run_folder

    pages = read_table(spark, tables_dir, "catalogue_pages")
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    wh.replace("page_quarantine", page_ops.catalogue_quarantine(pages))
    areas = area_dimension(page_ops.catalogue_records(pages), ("fetched_at", "page_id", "position"))
    wh.insert_ignore("dim_country", areas, ["code"])
    return wh.read("dim_country")


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw five-group K-Means labels of the latest year (best of ten starts)."""
    return segment_labels(stored_scored_panel(spark, tables_dir), "kmeans")


def quantile_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic five-group clustering seeded from fixed quantile rows."""
    return segment_labels(stored_scored_panel(spark, tables_dir), "quantile")


def scaled_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five ordered segments of the latest year clustered on 0-1 scaled features and score."""
    scored = stored_scored_panel(spark, tables_dir)
    return score_fact_from(scored, "scaled").ordered


def ordered_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year clusters renumbered by ascending mean score and named."""
    return stored_score_fact(spark, tables_dir).ordered


def segment_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score fact: every year of an area carries its latest-year segment."""
    return stored_score_fact(spark, tables_dir).fact


def most_improved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten areas whose score rose most between the panel's first and last year, as stored."""
    from panelscore.plans.warehouse import Warehouse
    from panelscore.session import run_folder

    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    warehouse.replace("most_improved", top_movers(stored_scored_panel(spark, tables_dir).df, 10, "improvement"))
    return warehouse.read("most_improved")


def top_finishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten areas with the highest last-year score, with their start score and change."""
    return top_movers(stored_scored_panel(spark, tables_dir).df, 10, "score_end")


# ---- reports ---------------------------------------------------------------------------------


def latest_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = stored_score_fact(spark, tables_dir)
    return reports.latest_ranking(sf.fact, sf.scored.latest_year)


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = stored_scored_panel(spark, tables_dir)
    return reports.region_summary(scored.df, scored.latest_year)


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_trend(stored_scored_panel(spark, tables_dir).df)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = stored_score_fact(spark, tables_dir)
    return reports.segment_summary(sf.fact, sf.scored.latest_year)


def top_improvers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_improvers(most_improved(spark, tables_dir))


def bottom_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = stored_score_fact(spark, tables_dir)
    return reports.bottom_quartile(sf.fact, sf.scored.latest_year)


def top_by_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = stored_score_fact(spark, tables_dir)
    return reports.top_by_gdp(sf.fact, sf.scored.latest_year)


def income_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year score statistics per income group, best group first."""
    scored = stored_scored_panel(spark, tables_dir)
    return reports.income_summary(scored.df, scored.latest_year)


def segment_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-year mean indicator values and score per segment."""
    sf = stored_score_fact(spark, tables_dir)
    return reports.segment_feature_profile(sf.fact, sf.scored.latest_year, list(FEATURES))


# ---- chart datasets --------------------------------------------------------------------------


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = stored_scored_panel(spark, tables_dir)
    return charts.score_distribution(spark, scored.df, scored.latest_year)


def segment_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = stored_score_fact(spark, tables_dir)
    return charts.segment_means(sf.fact, sf.scored.latest_year)


def improver_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.improver_bars(most_improved(spark, tables_dir))


def trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trend_line(stored_scored_panel(spark, tables_dir).df)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.feature_correlation(stored_scored_panel(spark, tables_dir).df, [*FEATURES, "score"])


def segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = stored_score_fact(spark, tables_dir)
    return charts.segment_shares(sf.fact, sf.scored.latest_year)


def before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end scores of the top movers as two rows each."""
    return reports.before_after(most_improved(spark, tables_dir))


def max_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest improvement among the movers (NULL when there are none)."""
    return most_improved(spark, tables_dir).agg(F.max("improvement").alias("max_improvement"))


def region_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per region and year, for per-region trend lines."""
    return reports.region_trends(stored_scored_panel(spark, tables_dir).df)


def rescore_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What leaving out the corruption indicator changes: both scores per area and year, and their difference."""
    key = ["country_code", "year"]
    # Both scorings start from this panel. The rescore persists it too, which leaves it as it is.
    stored_clean_panel(spark, tables_dir).persist()
    six = stored_scored_panel(spark, tables_dir).df.select(*key, "country_name", F.col("score").alias("score_six"))
    five = rescore_five_features(spark, tables_dir).select(*key, F.col("score").alias("score_five"))
    return six.join(five, key, "left").select(
        "country_code", "country_name", "year", "score_six", "score_five",
        F.bround(F.col("score_five") - F.col("score_six"), 2).alias("difference"),
    )


def facts_with_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored wide facts with region and income level of their areas, by SQL over the star schema."""
    stored_area_dimension(spark, tables_dir).createOrReplaceTempView("dim_country")
    panel_ops.current_versions(read_table(spark, tables_dir, "panel_facts")).createOrReplaceTempView("fact_economic")
    features = ", ".join(f"f.{name}" for name in FEATURES)
    return spark.sql(
        f"SELECT f.country_code, f.country_name, f.year, {features}, c.region, c.income_level "
        "FROM fact_economic f LEFT JOIN dim_country c ON f.country_code = c.code"
    )


def model_link_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the score facts without an area, and areas without scores."""
    scored = stored_scored_panel(spark, tables_dir).df.groupBy("country_code").agg(F.count("*").alias("score_rows"))
    areas = stored_area_dimension(spark, tables_dir).select(F.col("code").alias("country_code"), F.lit(True).alias("listed"))
    return scored.join(areas, "country_code", "full").where("score_rows is null or listed is null").select(
        "country_code",
        F.when(F.col("listed").isNull(), "no_area").otherwise("no_scores").alias("problem"),
        F.coalesce("score_rows", F.lit(0)).alias("score_rows"),
    )


# ---- approximate profiles at scale -----------------------------------------------------------


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score deciles per year from a mergeable quantile sketch."""
    scored = stored_scored_panel(spark, tables_dir).df
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_year = scored.groupBy("year").agg(F.percentile_approx("score", qs, 10_000).alias("_v"))
    return per_year.select("year", F.posexplode("_v").alias("_i", "value")).select(
        "year", F.round((F.col("_i") + 1) / F.lit(10.0), 1).alias("q"), "value"
    )


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and exact count of each raw feature over the clean panel."""
    clean = stored_clean_panel(spark, tables_dir)
    aggs = []
    for f in FEATURES:
        aggs.append(F.struct(F.lit(f).alias("feature"), F.count(f).alias("n"), F.percentile_approx(f, 0.5, 10_000).alias("median")))
    return clean.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("s")).select("s.feature", "s.n", "s.median")


def regional_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of each raw indicator per region and year over the clean panel."""
    regions = stored_area_dimension(spark, tables_dir).select(F.col("code").alias("country_code"), "region")
    panel = stored_clean_panel(spark, tables_dir).join(regions, "country_code", "left")
    values = panel.unpivot(["region", "year"], list(FEATURES), "feature", "value")
    return group_quantiles(values, ["feature", "region", "year"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature over the clean panel: counts, gaps, areas covered, range and exact median."""
    from panelscore.operators.impute import feature_medians

    clean = stored_clean_panel(spark, tables_dir)
    per_area = clean.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(f).alias(f"_n_{f}") for f in FEATURES],
        *[F.min(f).alias(f"_lo_{f}") for f in FEATURES],
        *[F.max(f).alias(f"_hi_{f}") for f in FEATURES],
    )
    totals = per_area.agg(
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_n_{f}").alias(f"_n_{f}") for f in FEATURES],
        *[F.count_if(F.col(f"_n_{f}") > 0).alias(f"_a_{f}") for f in FEATURES],
        *[F.min(f"_lo_{f}").alias(f"_lo_{f}") for f in FEATURES],
        *[F.max(f"_hi_{f}").alias(f"_hi_{f}") for f in FEATURES],
    ).first()
    rows = int(totals["_rows"] or 0)
    counts = {f: int(totals[f"_n_{f}"] or 0) for f in FEATURES}
    medians = feature_medians(clean, [f for f in FEATURES if counts[f] > 0], counts={f: c for f, c in counts.items() if c > 0})
    out = [
        (
            f,
            counts[f],
            rows - counts[f],
            int(totals[f"_a_{f}"] or 0),
            totals[f"_lo_{f}"],
            totals[f"_hi_{f}"],
            medians.get(f),
        )
        for f in FEATURES
    ]
    return spark.createDataFrame(
        out,
        "feature string, n_values bigint, n_missing bigint, n_areas bigint, min_value double, max_value double, median_value double",
    )


# ---- dashboard -------------------------------------------------------------------------------


def _selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_selections")


def _scored_selection(spark: SparkSession, tables_dir: str):
    scored = stored_scored_panel(spark, tables_dir)
    sel = _selections(spark, tables_dir)
    return scored.df, sel, selected_rows(scored.df, sel)


def _fact_selection(spark: SparkSession, tables_dir: str):
    sf = stored_score_fact(spark, tables_dir)
    sel = _selections(spark, tables_dir)
    return sf.fact, sel, selected_rows(sf.fact, sel)


def selection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.selection_keys(_scored_selection(spark, tables_dir)[2])


def country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.country_means(_scored_selection(spark, tables_dir)[2])


def score_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.score_bins(_scored_selection(spark, tables_dir)[2])


def segment_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.segment_row_counts(_fact_selection(spark, tables_dir)[2])


def segment_means_sliced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.segment_means_sliced(_fact_selection(spark, tables_dir)[2])


def gdp_score_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.gdp_score_points(_fact_selection(spark, tables_dir)[2])


def income_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.income_by_segment(_fact_selection(spark, tables_dir)[2])


def country_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.country_trends(_scored_selection(spark, tables_dir)[2])


def kpi_global_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, rows = _scored_selection(spark, tables_dir)
    return dashboard.kpi_global_average(rows, sel)


def kpi_countries_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, rows = _scored_selection(spark, tables_dir)
    return dashboard.kpi_countries_tracked(rows, sel)


def approx_countries_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, rows = _scored_selection(spark, tables_dir)
    return dashboard.approx_countries_tracked(rows, sel)


def kpi_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpi_yoy_change(stored_scored_panel(spark, tables_dir).df, _selections(spark, tables_dir))


def kpi_top_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sel, rows = _scored_selection(spark, tables_dir)
    return dashboard.kpi_top_country(rows, sel)


# ---- ingest and the observation log ----------------------------------------------------------


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API pages that cannot be used, with the reason."""
    return page_ops.page_quarantine(read_table(spark, tables_dir, "series_pages"))


def indicator_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated long observations parsed from every counting landed page.

    Unusable copies are written to a quarantine table (page id and reason) for refetching.
    """
    from panelscore.session import run_folder

    pages = read_table(spark, tables_dir, "series_pages")
    page_ops.page_quarantine(pages).write.mode("overwrite").parquet(run_folder(spark, "quarantine"))
    obs = page_ops.ingest_pages(pages, read_table(spark, tables_dir, "indicator_catalog"))
    return obs.drop("fetched_at")


def latest_observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of each indicator, area and year in the stored observation log."""
    return current_observations(read_table(spark, tables_dir, "indicator_obs"))


def observation_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observation state merged with newly parsed pages, newest fetch winning.

    The state starts from the observation log's current values, the merge is written back as the
    stored table's next version, and the same merge is applied again to show that a rerun leaves
    the table unchanged; the stored table is returned.
    """
    from panelscore.plans.observation_state import upsert_observations
    from panelscore.session import run_folder

    root = run_folder(spark, "observations")
    initial = current_observations(read_table(spark, tables_dir, "indicator_obs"))
    new = page_ops.ingest_pages(read_table(spark, tables_dir, "series_pages"), read_table(spark, tables_dir, "indicator_catalog"))
    upsert_observations(spark, root, new, initial)
    return upsert_observations(spark, root, new)


def wide_panel_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current long observations pivoted to the wide area-by-year panel (one shuffle of the log)."""
    valid = valid_observations(read_table(spark, tables_dir, "indicator_obs"))
    return align_latest(valid, read_table(spark, tables_dir, "indicator_catalog"), ["fetched_at", "fetch_id"])


def name_filled_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide alignment taking the name from any indicator that has the area-year."""
    valid = valid_observations(read_table(spark, tables_dir, "indicator_obs"))
    return align_latest(valid, read_table(spark, tables_dir, "indicator_catalog"), ["fetched_at", "fetch_id"], fill_names=True)


# ---- pipelines and exports -------------------------------------------------------------------


def full_ingest_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole first run into a fresh star schema under the shared checkpoint folder."""
    from panelscore.plans.pipelines import full_ingest_and_score as run
    from panelscore.session import run_folder

    return run(
        spark,
        read_table(spark, tables_dir, "series_pages"),
        read_table(spark, tables_dir, "indicator_catalog"),
        read_table(spark, tables_dir, "area_records"),
        run_folder(spark, "warehouse"),
    )


def rescore_five_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-feature rescore of the stored wide facts, into a fresh warehouse."""
    from panelscore.plans.pipelines import rescore_five_features as run
    from panelscore.session import run_folder

    root = run_folder(spark, "warehouse")
    return run(spark, read_table(spark, tables_dir, "panel_facts"), read_table(spark, tables_dir, "area_records"), root)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with newly landed pages folded in, rescored; scores and movers replaced."""
    from panelscore.plans.incremental import fold_in_pages
    from panelscore.session import run_folder

    names = ("panel_facts", "series_pages", "indicator_catalog", "area_records")
    return fold_in_pages(spark, *[read_table(spark, tables_dir, name) for name in names], run_folder(spark, "warehouse"))


def saved_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of newly landed observations under the model fitted on the stored panel."""
    from panelscore.plans.saved_model import save_model, score_with_model
    from panelscore.session import run_folder

    path = run_folder(spark, "model")
    save_model(stored_clean_panel(spark, tables_dir), path)
    catalog = read_table(spark, tables_dir, "indicator_catalog")
    copies = page_ops.counting_copies(read_table(spark, tables_dir, "series_pages"))
    return score_with_model(align_latest(page_ops.page_records(copies, catalog), catalog, ["fetched_at", "page_id"]), path)


def published_report_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region report of the published scores after newly landed pages, with the number of scores they changed."""
    from panelscore.plans.published import publish_scores, update_published
    from panelscore.session import run_folder

    facts, areas = read_table(spark, tables_dir, "panel_facts"), read_table(spark, tables_dir, "area_records")
    published = publish_scores(facts, areas, run_folder(spark, "published"))
    pages, catalog = read_table(spark, tables_dir, "series_pages"), read_table(spark, tables_dir, "indicator_catalog")
    return update_published(facts, pages, catalog, areas, published)


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore into a fresh warehouse, then recompute every report dataset from its tables."""
    from panelscore.plans.pipelines import refresh_reports
    from panelscore.plans.warehouse import Warehouse
    from panelscore.session import run_folder

    root = run_folder(spark, "warehouse")
    wh = Warehouse(spark, root)
    sf = stored_score_fact(spark, tables_dir)
    wh.replace("fact_scores", sf.fact)
    wh.replace("most_improved", top_movers(wh.read("fact_scores"), 10, "improvement"))
    wh.replace("fact_economic", panel_ops.current_versions(read_table(spark, tables_dir, "panel_facts")))
    return refresh_reports(spark, root, read_table(spark, tables_dir, "dashboard_selections"))


def scores_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the score fact as CSV part files and return them read back."""
    from panelscore.plans.warehouse import STAR_SCHEMA, read_csv, write_csv
    from panelscore.session import run_folder

    path = run_folder(spark, "exports") + "/scores"
    write_csv(stored_score_fact(spark, tables_dir).fact.select(*STAR_SCHEMA["fact_scores"].fieldNames()), path)
    return read_csv(spark, path, STAR_SCHEMA["fact_scores"])


# ---- streaming -------------------------------------------------------------------------------


def streaming_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ingest run as a stream over the landed pages, to completion, then read back."""
    from panelscore.session import run_folder
    from panelscore.streaming.common import table_files
    from panelscore.streaming.pages import run_page_ingest

    catalog = read_table(spark, tables_dir, "indicator_catalog")
    folder, files = table_files(spark, tables_dir, "series_pages")
    return run_page_ingest(spark, folder, catalog, run_folder(spark, "stream-pages"), files)


def streaming_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current observations kept by a stream over the observation log."""
    from panelscore.session import run_folder
    from panelscore.streaming.common import table_files
    from panelscore.streaming.revisions import run_revision_log

    folder, files = table_files(spark, tables_dir, "indicator_obs")
    return run_revision_log(spark, folder, run_folder(spark, "stream-revisions"), files)


def streaming_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness report kept by a stream over the stored panel rows."""
    from panelscore.session import run_folder
    from panelscore.streaming.common import table_files
    from panelscore.streaming.completeness import run_completeness

    folder, files = table_files(spark, tables_dir, "panel_facts")
    return run_completeness(spark, folder, run_folder(spark, "stream-completeness"), files)
