"""Scoring, segments, movers and reports on a small panel whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from panelscore.operators.areas import area_dimension
from panelscore.operators.movers import top_movers
from panelscore.operators.panel import clean_panel, completeness
from panelscore.plans import charts, reports
from panelscore.plans.flows import score_fact_from, scored_from_clean
from panelscore.spec import FIVE_FEATURES
from tests import worked_panel as wp


@pytest.fixture(scope="module")
def scored(spark):
    clean = clean_panel(wp.panel_facts(spark))
    return scored_from_clean(clean, area_dimension(wp.area_records(spark)))


@pytest.fixture(scope="module")
def fact(scored):
    return score_fact_from(scored, "kmeans")


def test_weights_six(scored):
    assert [round(w, 6) for w in scored.fit.weights.values()] == wp.WEIGHTS_SIX


def test_weights_five(spark):
    clean = clean_panel(wp.panel_facts(spark))
    five = scored_from_clean(clean, None, score_features=FIVE_FEATURES)
    assert [round(w, 6) for w in five.fit.weights.values()] == wp.WEIGHTS_FIVE
    rows = {(r.country_code, r.year): r for r in five.df.collect()}
    assert rows[("BBB", 2020)].school_enrollment_pct == 90
    assert rows[("WLD", 2022)].control_of_corruption is None
    assert ("FFF", 2021) not in rows


def test_scores_six(scored):
    got = {(r.country_code, r.year): r.score for r in scored.df.collect()}
    assert got == wp.SCORES_SIX


def test_imputation(scored):
    rows = {(r.country_code, r.year): r for r in scored.df.collect()}
    assert rows[("AAA", 2021)].gdp_per_capita_usd == 600
    assert rows[("AAA", 2021)].school_enrollment_pct == 65
    assert rows[("FFF", 2021)].gdp_per_capita_usd == 2000
    assert rows[("BBB", 2020)].school_enrollment_pct == 89.5
    assert rows[("WLD", 2022)].control_of_corruption == 0
    assert rows[("WLD", 2022)].region is None


def test_segments_match_optimum(fact):
    seg = {r.country_code: r.cluster_id for r in fact.ordered.collect()}
    assert seg == {"AAA": 0, "BBB": 0, "WLD": 1, "CCC": 2, "DDD": 3, "EEE": 4}
    fff = fact.fact.where(F.col("country_code") == "FFF").select("cluster_id").distinct().collect()
    assert [r.cluster_id for r in fff] == [None]


def test_quantile_segments_cover_five_groups(scored):
    ordered = score_fact_from(scored, "quantile").ordered.collect()
    assert sorted({r.cluster_id for r in ordered}) == [0, 1, 2, 3, 4]


def test_most_improved(scored):
    rows = top_movers(scored.df, 10).collect()
    assert [(r.country_code, r.improvement) for r in rows] == [
        ("AAA", 14.15),
        ("CCC", 11.82),
        ("BBB", 8.15),
        ("EEE", 6.51),
        ("DDD", 0.69),
    ]
    ends = top_movers(scored.df, 10, "score_end").collect()
    assert [r.country_code for r in ends] == ["EEE", "DDD", "CCC", "BBB", "AAA"]


def test_latest_ranking(fact):
    rows = reports.latest_ranking(fact.fact, fact.scored.latest_year).collect()
    assert [r.country_code for r in rows] == ["EEE", "DDD", "CCC", "WLD", "BBB", "AAA"]
    assert [r.global_rank for r in rows] == [1, 2, 3, 4, 5, 6]


def test_yearly_trend(scored):
    rows = reports.yearly_trend(scored.df).collect()
    assert [(r.year, r.global_avg_score, r.countries_tracked) for r in rows] == [
        (2020, 43.71, 6),
        (2021, 13.13, 2),
        (2022, 54.94, 6),
    ]


def test_bottom_quartile(fact):
    rows = reports.bottom_quartile(fact.fact, fact.scored.latest_year).collect()
    assert [r.country_name for r in rows] == ["AAA", "BBB"]


def test_score_distribution_median(spark, scored):
    rows = charts.score_distribution(spark, scored.df, scored.latest_year).collect()
    assert len(rows) == 30 and sum(r.n for r in rows) == 6
    assert rows[0].median == pytest.approx(50.565)
    assert rows[29].n == 1 and rows[0].n == 1


def test_completeness(spark):
    rows = completeness(wp.panel_facts(spark)).collect()
    assert [tuple(r) for r in rows] == [
        (2020, 6, 0, 0, 0, 1, 0, 0),
        (2021, 3, 3, 2, 2, 3, 1, 2),
        (2022, 6, 0, 0, 0, 1, 1, 0),
    ]
