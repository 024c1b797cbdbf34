"""Group-by reports and dashboard visuals against pandas over the same score fact."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelscore.operators.movers import top_movers
from panelscore.plans import charts, reports
from panelscore.plans.flows import score_fact_from, stored_scored_panel
from panelscore.spec import FEATURES


def r_even(x, places):
    return np.rint(np.asarray(x, dtype=float) * 10**places) / 10**places


@pytest.fixture(scope="module")
def fact(spark, tables_dir):
    sf = score_fact_from(stored_scored_panel(spark, tables_dir), "kmeans")
    stored = sf.fact.persist()
    return sf.scored.latest_year, stored, stored.toPandas()


def _mean_cents(s):
    c = np.rint(s.to_numpy() * 100)
    return c.sum() / len(c)


def test_summaries(fact):
    latest_year, sdf, pdf = fact
    latest = pdf[pdf["year"] == latest_year]
    for job, key in [(reports.region_summary, "region"), (reports.income_summary, "income_level"), (reports.segment_summary, "cluster_name")]:
        got = job(sdf, latest_year).toPandas()
        groups = latest.groupby(latest[key].fillna("<null>"))
        assert len(got) == groups.ngroups
        for row in got.itertuples():
            g = groups.get_group("<null>" if getattr(row, key) is None else getattr(row, key))
            assert row.avg_score == np.rint(_mean_cents(g["score"])) / 100
            assert (row.min_score, row.max_score, row.num_countries) == (g["score"].min(), g["score"].max(), len(g))
        assert list(got["avg_score"]) == sorted(got["avg_score"], reverse=True)


def test_top_by_gdp_and_means(fact):
    latest_year, sdf, pdf = fact
    latest = pdf[pdf["year"] == latest_year].copy()
    latest["g"] = r_even(latest["gdp_per_capita_usd"], 0)
    expect = latest.sort_values(["g", "country_code"], ascending=[False, True]).head(30)
    got = reports.top_by_gdp(sdf, latest_year).toPandas()
    assert list(got["gdp_per_capita_usd"]) == list(expect["g"]) and list(got["score"]) == list(expect["score"])
    means = charts.segment_means(sdf, latest_year).toPandas()
    for row in means.itertuples():
        g = latest[latest["cluster_name"] == row.cluster_name]["score"]
        assert row.avg_score == pytest.approx(g.mean(), abs=1e-9)
    trend = reports.trend_line(sdf).toPandas()
    for row in trend.itertuples():
        assert row.avg_score == pytest.approx(pdf[pdf["year"] == row.year]["score"].mean(), abs=1e-9)
    shares = charts.segment_shares(sdf, latest_year).toPandas()
    assert shares["n"].sum() == len(latest)
    for row in shares.itertuples():
        assert row.pct == r_even(100 * row.n / len(latest), 1)
    profile = reports.segment_feature_profile(sdf, latest_year, list(FEATURES)).toPandas()
    for row in profile.itertuples():
        g = latest[latest["cluster_id"] == row.cluster_id]
        assert row.num_countries == len(g)
        assert row.gdp_per_capita_usd == pytest.approx(g["gdp_per_capita_usd"].mean(), rel=1e-12)


def test_mover_views(spark, fact):
    _, sdf, _ = fact
    movers = top_movers(sdf, 10).persist()
    m = movers.toPandas()
    bars = charts.improver_bars(movers).toPandas()
    assert list(bars["improvement"]) == sorted(m["improvement"])
    assert reports.top_improvers(movers).toPandas()["improvement"].tolist() == m["improvement"].tolist()
    assert movers.agg(F.max("improvement")).first()[0] == m["improvement"].max()
