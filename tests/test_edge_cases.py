"""Edge cases on small panels built in the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from panelscore.functions import round_half_even
from panelscore.operators.panel import clean_panel
from panelscore.operators.ranking import global_rank
from panelscore.operators.segments import LEAST_POINTS_PER_PARTITION, fixed_points, kmeans_labels, prepare_points
from panelscore.plans import charts
from panelscore.plans.flows import scored_from_clean
from panelscore.sources.tables import TABLE_SCHEMAS
from panelscore.spec import FEATURES

T0 = datetime.datetime(2024, 1, 1)


def _panel(spark, rows):
    """rows: (code, year, six feature values)."""
    data = [(c, f"Area {c}", y, *[None if v is None else float(v) for v in vals], T0) for c, y, *vals in rows]
    return spark.createDataFrame(data, TABLE_SCHEMAS["panel_facts"])


def test_all_null_feature_is_left_out(spark):
    rows = [(c, y, 100 * i + y - 2000, i, 50 + i, None, 0.1 * i, 20 + y - 2020) for i, c in enumerate("ABCDEF") for y in (2020, 2021)]
    scored = scored_from_clean(clean_panel(_panel(spark, rows)), None)
    assert "school_enrollment_pct" not in scored.features
    assert set(scored.fit.weights) == set(FEATURES) - {"school_enrollment_pct"}
    out = scored.df.collect()
    assert all(r.school_enrollment_pct is None for r in out)
    assert all(0 <= r.score <= 100 for r in out)


def test_constant_feature_scales_to_zero_and_weighs_nothing(spark):
    rows = [(c, 2020, 100 * (i + 1), i, 50 + 3 * i, 75, 0.1 * i, 20 + i * i) for i, c in enumerate("ABCDEF")]
    scored = scored_from_clean(clean_panel(_panel(spark, rows)), None)
    assert scored.fit.weights["school_enrollment_pct"] == pytest.approx(0.0, abs=1e-12)
    corr = {(r.feature_a, r.feature_b): r.r for r in charts.feature_correlation(scored.df, [*FEATURES, "score"]).collect()}
    assert corr[("school_enrollment_pct", "school_enrollment_pct")] is None
    assert corr[("school_enrollment_pct", "gdp_per_capita_usd")] is None
    assert corr[("gdp_per_capita_usd", "gdp_per_capita_usd")] == 1.0


def test_ties_share_rank_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", 90.0), ("b", 90.0), ("c", 80.0), ("d", 79.99)], "country_code string, score double")
    ranks = {r.country_code: r.global_rank for r in global_rank(df).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_bins_put_inner_edges_up_and_max_in_last(spark):
    df = spark.createDataFrame([(c, 2022, float(s)) for c, s in zip("abcd", [0, 1, 2, 3])], "country_code string, year int, score double")
    rows = charts.score_distribution(spark, df, 2022, bins=3).collect()
    assert [r.n for r in rows] == [1, 1, 2]
    assert [(r.lo, r.hi) for r in rows] == [(0.0, 1.0), (1.0, 2.0), (2.0, 3.0)]


def test_equal_scores_span_one_point(spark):
    df = spark.createDataFrame([("a", 2022, 40.0), ("b", 2022, 40.0)], "country_code string, year int, score double")
    rows = charts.score_distribution(spark, df, 2022).collect()
    assert rows[0].lo == pytest.approx(39.5) and rows[-1].hi == pytest.approx(40.5)
    assert sum(r.n for r in rows) == 2 and rows[0].median == 40.0


def test_half_even_rounding(spark):
    row = spark.range(1).select(round_half_even(F.lit(0.125)).alias("a"), round_half_even(F.lit(8.345)).alias("b")).first()
    assert (row.a, row.b) == (0.12, 8.35)


def test_too_few_distinct_points_is_an_error(spark):
    pts = spark.createDataFrame([(c, 1.0, 2.0) for c in "abcdef"] + [("g", 3.0, 4.0)], "country_code string, x double, y double")
    with pytest.raises(ValueError, match="distinct"):
        kmeans_labels(pts, ["x", "y"])


def test_a_failing_start_is_not_passed_over(spark, monkeypatch):
    from pyspark.ml.clustering import KMeans

    def failing_fit(self, dataset, params=None):
        raise RuntimeError("made-up loss of an executor")

    monkeypatch.setattr(KMeans, "fit", failing_fit)
    pts = spark.createDataFrame([(f"p{i}", float(i), float(i * i)) for i in range(20)], "country_code string, x double, y double")
    with pytest.raises(RuntimeError, match="made-up loss"):
        kmeans_labels(pts, ["x", "y"])


def test_fallback_when_every_start_finds_too_few_centres(spark, monkeypatch):
    import numpy as np
    from pyspark.ml.clustering import KMeans

    whole_fit = KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, dataset: whole_fit(self.copy({self.k: 3}), dataset))
    rng = np.random.default_rng(4)
    pts = [(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 10, (60, 2)))]
    df = spark.createDataFrame(pts, "country_code string, x double, y double")
    labels = {r.country_code: r.cluster for r in kmeans_labels(df, ["x", "y"]).collect()}
    assert sorted(set(labels.values())) == [0, 1, 2, 3, 4]
    X = np.array([[x, y] for _, x, y in pts])
    lab = np.array([labels[c] for c, _, _ in pts])
    centres = np.array([X[lab == c].mean(axis=0) for c in range(5)])
    d = ((X[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (d[np.arange(len(X)), lab] <= d.min(axis=1) * (1 + 1e-9) + 1e-9).all()


def test_many_clustering_points_are_dealt_over_the_cores(spark):
    points = spark.range(4 * LEAST_POINTS_PER_PARTITION).selectExpr("cast(id as string) AS country_code", "id % 100 / 2 AS score")
    laid_out, n = prepare_points(points, ["score"], 5, persist=False)
    assert n == 4 * LEAST_POINTS_PER_PARTITION
    assert laid_out.rdd.getNumPartitions() == min(4, spark.sparkContext.defaultParallelism)


def test_slow_clustering_takes_few_passes_over_the_points(spark):
    import numpy as np

    x = np.random.default_rng(7).normal(0, 100, (20_000, 2))
    starts = [x[:5], x[5:10]]
    points = spark.createDataFrame(x.tolist(), "x double, y double").repartition(3).persist()
    fits = fixed_points(points, len(x), ["x", "y"], [start.tolist() for start in starts], max_passes=40)
    for start, (cost, centres, sizes) in zip(starts, fits):
        want, moved, steps = start, None, 0
        while moved is None or np.abs(moved - want).max() > 1e-10:
            want = want if moved is None else moved
            d = ((x[:, None] - want) ** 2).sum(axis=2)
            moved, steps = np.array([x[d.argmin(axis=1) == c].mean(axis=0) for c in range(5)]), steps + 1
        assert steps > 40
        assert np.allclose(centres, want, atol=1e-6)
        assert sizes == np.bincount(d.argmin(axis=1)).tolist()
        assert np.isclose(cost, d.min(axis=1).sum())
    points.unpersist()


def test_cells_stand_for_every_point(spark):
    import numpy as np

    from panelscore.operators.segments import weighted_cells

    x = np.random.default_rng(3).normal(0, 1, (5_000, 2)).round(2)
    x[17] = [1e6, -3.0]
    points = spark.createDataFrame(x.tolist(), "x double, y double").repartition(3)
    cells = np.array(weighted_cells(points, len(x), ["x", "y"], most=300).collect())
    assert 250 <= len(cells) <= 303
    assert cells[:, 0].sum() == len(x)
    assert np.allclose(cells[:, 0] @ cells[:, 1:], x.sum(axis=0))
    assert [1.0, 1e6, -3.0] in cells.tolist()


def test_ten_starts_take_few_passes_over_the_points(spark, monkeypatch):
    import numpy as np

    from panelscore.operators import segments

    passes, condensed = [], segments._condensed
    monkeypatch.setattr(segments, "_condensed", lambda *args: passes.append(1) or condensed(*args))
    x = np.random.default_rng(7).normal(0, 100, (60_000, 2))
    points = spark.createDataFrame(x.tolist(), "x double, y double").selectExpr("cast(uuid() as string) AS country_code", "*").persist()
    labelled = kmeans_labels(points, ["x", "y"]).join(points, "country_code").select("cluster", "x", "y").toPandas()
    assert len(passes) <= 30
    values, label = labelled[["x", "y"]].to_numpy(), labelled["cluster"].to_numpy()
    d = ((values[:, None] - np.array([values[label == c].mean(axis=0) for c in range(5)])) ** 2).sum(axis=2)
    assert (d[np.arange(len(d)), label] <= d.min(axis=1) * (1 + 1e-9)).all()
    points.unpersist()
