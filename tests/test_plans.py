"""Physical-plan properties that keep the jobs scalable."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from panelscore import jobs
from panelscore.operators.ranking import global_rank
from panelscore.plans import pipelines
from panelscore.plans.flows import stored_scored_panel


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_current_versions_combine_before_the_shuffle(spark, tables_dir):
    text = plan_text(jobs.clean_panel(spark, tables_dir))
    assert "partial_max" in text
    assert "Exchange hashpartitioning(country_code" in text


def test_revisions_combine_before_the_shuffle(spark, tables_dir):
    text = plan_text(jobs.latest_observation_revisions(spark, tables_dir))
    assert "partial_max" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_alignment_shuffles_the_log_once(spark, tables_dir):
    text = plan_text(jobs.wide_panel_alignment(spark, tables_dir))
    assert text.count("Exchange hashpartitioning") == 1


def test_rank_table_is_broadcast(spark, tables_dir):
    scored = stored_scored_panel(spark, tables_dir)
    text = plan_text(global_rank(scored.df.where(F.col("year") == scored.latest_year)))
    assert "BroadcastHashJoin [_c#" in text


def test_correlations_share_one_small_aggregate(spark):
    from panelscore.plans.charts import feature_correlation

    rows = [(1.0, 2.0, None), (2.0, 4.0, 1.0), (3.0, 5.0, 1.0)]
    report = feature_correlation(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    assert report._jdf.queryExecution().optimizedPlan().toString().count("covar_samp(") == 1
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in report.collect()}
    assert got[("b", "a")] == pytest.approx(0.9819805)
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and len(got) == 6


def test_rescore_derives_the_clean_panel_once(spark, tables_dir, monkeypatch):
    held, check = [], pipelines.assert_unique_key
    monkeypatch.setattr(pipelines, "assert_unique_key", lambda df, *args: held.append(df.storageLevel.useMemory) or check(df, *args))
    jobs.rescore_impact(spark, tables_dir)
    assert held[0]
