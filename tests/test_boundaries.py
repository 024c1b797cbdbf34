"""Values on a limit: thresholds, repeated middle values, text after JSON, tables stored in parts."""

import pytest
from pyspark.sql import functions as F

from panelscore import jobs
from panelscore.operators.order_stats import exact_medians, score_cents_histogram, score_percentiles
from panelscore.sources import read_table
from panelscore.sources.pages import is_array
from tests.frames import normalised_rows, spark_rows


def test_rows_on_any_score_threshold_are_kept(spark):
    scores = spark.range(10_001).select(F.col("id").alias("cents"), (F.col("id") / 100).alias("score"))
    hist = score_cents_histogram(scores, groups=["cents"])
    got = score_percentiles(hist, {"p25": 0.25}, ["cents"], per_unit=1.0)
    assert got.where("p25 <> cents").count() == 0


def test_median_between_two_heavily_repeated_values(spark):
    rows = spark.range(4_000).select(F.lit("f").alias("k"), F.when(F.col("id") < 2_000, 1.0).otherwise(5.0).alias("v"))
    assert exact_medians(rows, "k", "v", direct_limit=100) == {"f": 3.0}


def test_text_after_a_json_array_is_no_array(spark):
    texts = ["[]", '[{"a": 1}, [2]]', "[1]<html>", "[1],[2]", "[1", "{}", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r["k"] for r in rows.where(is_array(F.col("t"))).orderBy("k").collect()] == [0, 1]


@pytest.mark.parametrize(
    ("job", "batch", "table"),
    [
        (jobs.streaming_page_ingest, jobs.indicator_page_ingest, "series_pages"),
        (jobs.streaming_completeness, jobs.completeness, "panel_facts"),
        (jobs.streaming_revision_log, jobs.latest_observation_revisions, "indicator_obs"),
    ],
)
def test_streams_read_tables_stored_in_parts(spark, odd_dir, tmp_path, job, batch, table):
    for name in {table, "indicator_catalog"}:
        read_table(spark, odd_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got, want = job(spark, str(tmp_path)), batch(spark, str(tmp_path))
    assert got.count() > 0
    assert normalised_rows(spark_rows(got.select(*want.columns))) == normalised_rows(spark_rows(want))


def test_rescore_impact_and_links(spark, odd_dir):
    impact = jobs.rescore_impact(spark, odd_dir)
    assert impact.count() == jobs.composite_score(spark, odd_dir).count()
    assert impact.where("abs(difference - (score_five - score_six)) > 0.005001").count() == 0
    links = {r["country_code"]: r["problem"] for r in jobs.model_link_check(spark, odd_dir).collect()}
    scored = {r[0] for r in jobs.composite_score(spark, odd_dir).select("country_code").distinct().collect()}
    assert all((problem == "no_area") == (code in scored) for code, problem in links.items())
    facts = jobs.facts_with_areas(spark, odd_dir)
    assert facts.count() == facts.select("country_code", "year").distinct().count()
