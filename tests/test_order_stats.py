"""Exact order statistics: the bracketing path must agree with a plain sort."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelscore.operators.order_stats import exact_medians, score_cents_histogram, score_percentiles


def _long(spark, groups):
    rows = [(k, None if v is None else float(v)) for k, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "feature string, value double").repartition(5)


@pytest.mark.parametrize("direct_limit,accuracy", [(10_000_000, 10_000), (40, 200), (7, 100)])
def test_bracketing_matches_sort(spark, direct_limit, accuracy):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(0, 1e4, 3001).round(2),
        "ties": rng.integers(0, 5, 2000),
        "even": rng.exponential(3, 1000),
        "const": np.full(500, 7.25),
        "one": np.array([3.5]),
    }
    got = exact_medians(_long(spark, groups), "feature", "value", direct_limit=direct_limit, accuracy=accuracy)
    for k, vals in groups.items():
        assert got[k] == pytest.approx(float(np.median(vals)), abs=0, rel=1e-15), k


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300))
def test_medians_of_small_integer_sets(spark, values):
    got = exact_medians(_long(spark, {"x": values + [None]}), "feature", "value", direct_limit=5, accuracy=100)
    assert got["x"] == float(np.median(values))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=200), st.sampled_from([0.1, 0.25, 0.5, 0.9]))
def test_score_percentiles_match_numpy(spark, cents_values, p):
    scores = [c / 100 for c in cents_values]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    row = score_percentiles(score_cents_histogram(df), {"v": p}).first()
    assert row["v"] == pytest.approx(float(np.percentile(scores, p * 100)), abs=1e-9)
    assert row["n"] == len(scores)


def test_group_quantiles_of_hot_and_tiny_groups(spark):
    import numpy as np

    from panelscore.operators.order_stats import group_quantiles

    rng = np.random.default_rng(4)
    groups = {"hot": rng.normal(size=20_000).round(2), None: rng.random(7), "": [1.5, 1.5], "one": [3.0], "empty": []}
    rows = [(g, k, float(v)) for g, values in groups.items() for k, v in enumerate(values)] + [("empty", 0, None), ("one", 1, None)]
    frame = spark.createDataFrame(rows, "g string, place int, v double")
    got = {r.g: (r.n_values, r.low, r.mid) for r in group_quantiles(frame, ["g"], "v", {"low": 0.1, "mid": 0.5}).collect()}
    assert set(got) == {"hot", None, "", "one"}
    for g, (n, low, mid) in got.items():
        assert n == len(groups[g])
        assert np.allclose([low, mid], np.quantile(groups[g], [0.1, 0.5]), rtol=1e-12)
