"""Jobs checked against independent NumPy/pandas versions written from their definitions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore import jobs
from panelscore.sql import all_sql
from panelscore.plans import charts, reports
from panelscore.plans.flows import score_fact_from, stored_scored_panel
from panelscore.operators.movers import top_movers
from panelscore.sources import read_table
from panelscore.spec import FEATURES
from tests.frames import duck_connection

TABLES = ["panel_facts", "area_records", "indicator_obs", "series_pages", "indicator_catalog", "dashboard_selections"]


def r2(x):
    return np.rint(np.asarray(x, dtype=float) * 100.0) / 100.0


@pytest.fixture(scope="module")
def scored(spark, tables_dir):
    return stored_scored_panel(spark, tables_dir)


@pytest.fixture(scope="module")
def scored_pd(scored):
    return scored.df.toPandas()


@pytest.fixture(scope="module")
def fact(scored):
    return score_fact_from(scored, "kmeans")


@pytest.fixture(scope="module")
def numpy_fit(tables_dir):
    con = duck_connection(tables_dir, TABLES)
    imputed = con.execute(all_sql()["global_median_impute"]).df()
    X = imputed[list(FEATURES)].to_numpy(dtype=float)
    lo, hi = X.min(axis=0), X.max(axis=0)
    scaled = (X - lo) / (hi - lo)
    cov = np.cov(scaled, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    raw = np.abs(vecs[:, order]) @ ratios
    weights = raw / raw.sum()
    total = sum(scaled[:, j] * weights[j] for j in range(len(FEATURES)))
    imputed["score"] = r2(total * 100.0)
    return weights, imputed


def test_weights_match_numpy(scored, numpy_fit):
    weights, _ = numpy_fit
    got = np.array([scored.fit.weights[f] for f in FEATURES])
    assert np.allclose(got, weights, atol=1e-12)
    assert (got >= 0).all() and math.isclose(got.sum(), 1.0, abs_tol=1e-12)


def test_scores_match_numpy(scored_pd, numpy_fit):
    _, expected = numpy_fit
    merged = scored_pd.merge(expected, on=["country_code", "year"], suffixes=("", "_np"))
    assert len(merged) == len(scored_pd) == len(expected)
    assert (merged["score"] == merged["score_np"]).all()
    assert scored_pd["score"].between(0, 100).all()


def test_scores_independent_of_partitioning(spark, tables_dir, scored):
    facts = read_table(spark, tables_dir, "panel_facts").repartition(13).orderBy(F.rand(3))
    from panelscore.operators.areas import area_dimension
    from panelscore.operators.panel import clean_panel
    from panelscore.plans.flows import scored_from_clean

    other = scored_from_clean(clean_panel(facts), area_dimension(read_table(spark, tables_dir, "area_records")))
    assert np.allclose([other.fit.weights[f] for f in FEATURES], [scored.fit.weights[f] for f in FEATURES], atol=1e-13)
    a = {(r.country_code, r.year): r.score for r in other.df.collect()}
    b = {(r.country_code, r.year): r.score for r in scored.df.collect()}
    assert a == b


def test_kmeans_is_fixed_point_with_five_groups(fact, scored):
    pts = fact.labels.join(scored.df.where(F.col("year") == scored.latest_year), "country_code").toPandas()
    cols = list(scored.features) + ["score"]
    X = pts[cols].to_numpy(dtype=float)
    labels = pts["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centres = np.array([X[labels == c].mean(axis=0) for c in range(5)])
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(X)), labels]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-9).all()


def test_segments_ordered_by_mean(fact, scored):
    latest = fact.fact.where(F.col("year") == scored.latest_year).toPandas()
    means = latest.groupby("cluster_id")["score"].mean().sort_index()
    assert list(means.index) == [0, 1, 2, 3, 4]
    assert means.is_monotonic_increasing
    per_code = fact.fact.groupBy("country_code").agg(F.count_distinct("cluster_id").alias("n")).where("n > 1").count()
    assert per_code == 0


def test_global_rank_brute_force(fact, scored):
    got = reports.latest_ranking(fact.fact, scored.latest_year).toPandas()
    expect = got["score"].rank(method="min", ascending=False).astype(int)
    assert (got["global_rank"] == expect).all()
    assert list(got["score"]) == sorted(got["score"], reverse=True)


def test_bottom_quartile_brute_force(fact, scored, scored_pd):
    latest = scored_pd[scored_pd["year"] == scored.latest_year]
    threshold = np.percentile(latest["score"].to_numpy(), 25)
    expect = latest[latest["score"] <= threshold + 1e-9].sort_values(["score", "country_code"])
    got = reports.bottom_quartile(fact.fact, scored.latest_year).toPandas()
    assert list(got["score"]) == list(expect["score"])
    assert list(got["country_name"].fillna("<null>")) == list(expect["country_name"].fillna("<null>"))


def test_score_distribution_brute_force(spark, scored, scored_pd):
    latest = scored_pd[scored_pd["year"] == scored.latest_year]["score"]
    got = charts.score_distribution(spark, scored.df, scored.latest_year).toPandas()
    c = np.rint(latest.to_numpy() * 100).astype(int)
    lo, hi = c.min(), c.max()
    bins = np.minimum((30 * (c - lo)) // (hi - lo), 29)
    assert list(got["n"]) == list(np.bincount(bins, minlength=30))
    assert got["median"].iloc[0] == pytest.approx(np.median(latest.to_numpy()), abs=1e-9)
    assert got["n"].sum() == len(latest)


def test_correlation_brute_force(scored, scored_pd):
    got = charts.feature_correlation(scored.df, [*FEATURES, "score"]).toPandas()
    names = [*FEATURES, "score"]
    corr = np.corrcoef(scored_pd[names].to_numpy(dtype=float), rowvar=False)
    assert len(got) == 28
    for r in got.itertuples():
        i, j = names.index(r.feature_a), names.index(r.feature_b)
        assert j <= i
        assert r.r == pytest.approx(corr[i, j], abs=1e-9)


def test_movers_brute_force(scored, scored_pd):
    named = scored_pd[scored_pd["country_name"].notna()]
    y0, y1 = named["year"].min(), named["year"].max()
    start = named[named["year"] == y0][["country_code", "score"]].rename(columns={"score": "s0"})
    end = named[named["year"] == y1][["country_code", "country_name", "score"]].rename(columns={"score": "s1"})
    both = start.merge(end, on="country_code")
    both["improvement"] = r2(both["s1"] - both["s0"])
    expect = both.sort_values(["improvement", "country_code"], ascending=[False, True]).head(10)
    got = top_movers(scored.df, 10).toPandas()
    assert list(got["country_code"]) == list(expect["country_code"])
    assert list(got["improvement"]) == list(expect["improvement"])


def test_approx_within_tolerance(spark, tables_dir, scored_pd):
    got = jobs.approx_score_quantiles(spark, tables_dir).toPandas()
    for (year, q), grp in got.groupby(["year", "q"]):
        scores = np.sort(scored_pd[scored_pd["year"] == year]["score"].to_numpy())
        n = len(scores)
        v = grp["value"].iloc[0]
        lo_rank = np.searchsorted(scores, v, "left") + 1
        hi_rank = np.searchsorted(scores, v, "right")
        target = math.ceil(q * n)
        assert min(abs(lo_rank - target), abs(hi_rank - target)) <= 0.01 * n or lo_rank <= target <= hi_rank
    exact = {r.selection_id: r.value for r in jobs.kpi_countries_tracked(spark, tables_dir).collect()}
    approx = {r.selection_id: r.value for r in jobs.approx_countries_tracked(spark, tables_dir).collect()}
    for sid, v in exact.items():
        assert abs(approx[sid] - v) <= math.ceil(0.05 * v)


def test_observed_values_survive_imputation(spark, tables_dir, scored_pd):
    clean = jobs.clean_panel(spark, tables_dir).toPandas()
    merged = clean.merge(scored_pd, on=["country_code", "year"], suffixes=("_raw", ""))
    assert len(merged) == len(clean) == len(scored_pd)
    for f in FEATURES:
        seen = merged[f + "_raw"].notna()
        assert (merged.loc[seen, f + "_raw"] == merged.loc[seen, f]).all()
        assert merged[f].notna().all()


def test_one_row_per_area_year(scored_pd):
    assert not scored_pd.duplicated(["country_code", "year"]).any()


def test_quantile_kmeans_matches_numpy(scored, scored_pd):
    from panelscore.plans.flows import segment_labels

    latest = scored_pd[scored_pd["year"] == scored.latest_year]
    cols = list(scored.features) + ["score"]
    ordered = latest.sort_values(["gdp_per_capita_usd", "country_code"], kind="mergesort").reset_index(drop=True)
    X = ordered[cols].to_numpy(dtype=float)
    n = len(X)
    centres = np.array([X[int(q * (n - 1))] for q in (0.1, 0.3, 0.5, 0.7, 0.9)])
    for _ in range(20):
        d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        moved = centres.copy()
        for c in range(5):
            if (labels == c).any():
                moved[c] = X[labels == c].mean(axis=0)
        if np.array_equal(moved, centres):
            break
        centres = moved
    expected = dict(zip(ordered["country_code"], labels))
    got = {r.country_code: r.cluster for r in segment_labels(scored, "quantile").collect()}
    assert got == expected


def _numpy_scores(panel):
    """Pandas/NumPy version of the scoring method on a clean panel frame."""
    df = panel.copy()
    for f in FEATURES:
        df[f] = df[f].fillna(df.groupby("country_code")[f].transform("median"))
    for f in FEATURES:
        df[f] = df[f].fillna(df[f].median())
    X = df[list(FEATURES)].to_numpy(dtype=float)
    lo, hi = X.min(axis=0), X.max(axis=0)
    scaled = (X - lo) / (hi - lo)
    vals, vecs = np.linalg.eigh(np.cov(scaled, rowvar=False))
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    raw = np.abs(vecs[:, order]) @ ratios
    w = raw / raw.sum()
    df["score"] = r2(sum(scaled[:, j] * w[j] for j in range(len(FEATURES))) * 100.0)
    return df, np.abs(vecs[:, order]).T, ratios


def test_pca_components_match_numpy(spark, tables_dir):
    con = duck_connection(tables_dir, TABLES)
    clean = con.execute(all_sql()["clean_panel"]).df()
    _, loadings, ratios = _numpy_scores(clean)
    got = jobs.pca_components(spark, tables_dir).toPandas()
    for r in got.itertuples():
        assert r.variance_ratio == pytest.approx(ratios[r.component - 1], abs=1e-12)
        assert r.abs_loading == pytest.approx(loadings[r.component - 1, FEATURES.index(r.feature)], abs=1e-9)


def test_known_area_scores_match_numpy(spark, tables_dir):
    con = duck_connection(tables_dir, TABLES)
    clean = con.execute(all_sql()["clean_panel"]).df()
    dim = con.execute(all_sql()["area_dimension_load"]).df()
    codes = set(dim["code"])
    expected, _, _ = _numpy_scores(clean[clean["country_code"].isin(codes)])
    got = jobs.known_area_scores(spark, tables_dir).toPandas()
    merged = got.merge(expected, on=["country_code", "year"], suffixes=("", "_np"))
    assert len(merged) == len(got) == len(expected)
    assert (merged["score"] == merged["score_np"]).all()
    # Region is NULL only where the catalogue's own value is.
    regions = got.merge(dim, left_on="country_code", right_on="code", suffixes=("", "_dim"))
    assert len(regions) == len(got)
    assert (regions["region"].isna() == regions["region_dim"].isna()).all()


def test_scaled_segments_properties(spark, tables_dir, scored):
    seg = jobs.scaled_kmeans_segments(spark, tables_dir).toPandas()
    latest = scored.df.where(F.col("year") == scored.latest_year).select("country_code", "score").toPandas()
    merged = seg.merge(latest, on="country_code")
    assert len(merged) == len(latest)
    means = merged.groupby("cluster_id")["score"].mean().sort_index()
    assert list(means.index) == [0, 1, 2, 3, 4] and means.is_monotonic_increasing
