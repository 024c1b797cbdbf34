"""End-to-end pipelines: the tables they write, their exports, and idempotent reruns."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelscore.operators.areas import area_dimension
from panelscore.plans.pipelines import full_ingest_and_score, refresh_reports, rescore_five_features
from panelscore.plans.warehouse import STAR_SCHEMA, Warehouse, read_csv
from panelscore.sources import read_table
from tests.frames import normalised_rows, spark_rows


@pytest.fixture(scope="module")
def ingest_run(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="panelscore-wh-")
    fact = full_ingest_and_score(
        spark,
        read_table(spark, tables_dir, "series_pages"),
        read_table(spark, tables_dir, "indicator_catalog"),
        read_table(spark, tables_dir, "area_records"),
        root,
    )
    return root, fact


def test_ingest_writes_star_schema(spark, ingest_run):
    root, fact = ingest_run
    wh = Warehouse(spark, root)
    years = sorted(r.year for r in wh.read("dim_year").collect())
    assert years == list(range(2013, 2023))
    assert os.path.isdir(os.path.join(root, "fact_economic", "year=2022"))
    raw = wh.read("fact_economic")
    assert raw.count() == fact.count()
    assert fact.groupBy("country_code", "year").count().where("count > 1").count() == 0
    latest = fact.where(F.col("year") == fact.agg(F.max("year")).first()[0])
    assert latest.where(F.col("cluster_id").isNull()).count() == 0
    movers = wh.read("most_improved").collect()
    assert len(movers) == 10
    assert [m.improvement for m in movers] == sorted((m.improvement for m in movers), reverse=True)
    assert wh.read("page_quarantine").count() > 0


def test_ingest_exports_csv_with_header(spark, ingest_run):
    root, fact = ingest_run
    parts = glob.glob(os.path.join(root, "exports", "scores", "part-*.csv"))
    assert parts
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip().split(",") == STAR_SCHEMA["fact_scores"].fieldNames()
    back = read_csv(spark, os.path.join(root, "exports", "scores"), STAR_SCHEMA["fact_scores"])
    stored = Warehouse(spark, root).read("fact_scores")
    assert normalised_rows(spark_rows(back)) == normalised_rows(spark_rows(stored))


def test_dimension_insert_ignore_keeps_first_records(spark, tables_dir, ingest_run):
    root, _ = ingest_run
    wh = Warehouse(spark, root)
    before = normalised_rows(spark_rows(wh.read("dim_country")))
    renamed = area_dimension(read_table(spark, tables_dir, "area_records")).withColumn("name", F.lit("renamed"))
    wh.insert_ignore("dim_country", renamed, ["code"])
    assert normalised_rows(spark_rows(wh.read("dim_country"))) == before


def test_rescore_replaces_tables(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="panelscore-wh-")
    facts = read_table(spark, tables_dir, "panel_facts")
    areas = read_table(spark, tables_dir, "area_records")
    first = rescore_five_features(spark, facts, areas, root).count()
    second = rescore_five_features(spark, facts, areas, root)
    wh = Warehouse(spark, root)
    assert second.count() == first == wh.read("fact_scores").count()
    assert wh.read("most_improved").count() == 10
    scored = second.where(F.col("control_of_corruption").isNull()).count()
    raw_missing = facts.where(F.col("control_of_corruption").isNull() | F.isnan("control_of_corruption"))
    assert scored > 0 and raw_missing.count() > 0
    reports = {r.report: r.rows for r in refresh_reports(spark, root, read_table(spark, tables_dir, "dashboard_selections")).collect()}
    assert reports["segment_summary"] == 5 and reports["feature_correlation"] == 28


def test_observation_upsert_writes_back_idempotently(spark, tables_dir):
    from panelscore.operators.revisions import current_observations, merge_observations
    from panelscore.plans.observation_state import latest_version, upsert_observations
    from panelscore.sources.pages import ingest_pages

    root = tempfile.mkdtemp(prefix="panelscore-obs-") + "/state"
    initial = current_observations(read_table(spark, tables_dir, "indicator_obs"))
    new = ingest_pages(read_table(spark, tables_dir, "series_pages"), read_table(spark, tables_dir, "indicator_catalog"))
    once = upsert_observations(spark, root, new, initial)
    twice = upsert_observations(spark, root, new)
    assert latest_version(spark, root) == 2
    expected = normalised_rows(spark_rows(merge_observations(initial, new)))
    assert normalised_rows(spark_rows(once)) == expected
    assert normalised_rows(spark_rows(twice)) == expected
