"""SQL views, CSV round trips, session settings and the one-pass alignment."""

import tempfile

import pytest

from panelscore.plans.views import register_views
from panelscore.plans.warehouse import read_csv, write_csv


def test_views_answer_sql(spark, tables_dir):
    names = register_views(spark, tables_dir)
    assert "fact_scores" in names
    row = spark.sql("SELECT count(*) AS n, count(DISTINCT cluster_name) AS k FROM fact_scores WHERE year = (SELECT max(year) FROM fact_scores)").first()
    assert row.n > 0 and row.k == 5


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up names exercising quoting: commas, quotes, line breaks, blanks, accents and empties.
    rows = [
        (1, "plain", 1.5),
        (2, " lead and trail ", None),
        (3, 'has "quotes", commas', 0.30000000000000004),
        (4, "line\nbreak", -2.0),
        (5, "", 1e-300),
        (6, None, 12345.678901234567),
        (7, "Ñoland Øtrakado, Républic", 2.0),
    ]
    df = spark.createDataFrame(rows, "id int, name string, v double")
    path = tempfile.mkdtemp(prefix="panelscore-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_cluster_settings_scale_with_input():
    from panelscore.session import cluster_settings

    small = cluster_settings(10 * 2**30, executor_cores=4, executors=2)
    big = cluster_settings(100 * 2**40, executor_cores=8, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


@pytest.mark.parametrize("dataset", ["tables_dir", "odd_dir"])
def test_one_pass_alignment_equals_two_pass(spark, request, dataset):
    from panelscore.operators.revisions import align_latest, align_panel
    from panelscore.sources import pages as page_ops
    from panelscore.sources import read_table

    folder = request.getfixturevalue(dataset)
    pages, catalog = read_table(spark, folder, "series_pages"), read_table(spark, folder, "indicator_catalog")
    two = align_panel(page_ops.ingest_pages(pages, catalog), catalog)
    one = align_latest(page_ops.page_records(page_ops.counting_copies(pages), catalog), catalog, ["fetched_at", "page_id"])
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
