"""Streams over files landing in random order, stopped and resumed, must end equal to batch runs."""

import os
import tempfile
from datetime import datetime

import pytest

from panelscore import jobs
from panelscore.sources import read_table
from panelscore.streaming.pages import run_page_ingest
from panelscore.streaming.revisions import run_revision_log
from tests.frames import normalised_rows, spark_rows


def _land_in_parts(df, folder, parts, seed):
    """Append ``df`` to ``folder`` as ``parts`` files of randomly chosen rows, one write each."""
    pieces = df.randomSplit([1.0] * parts, seed)
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="panelscore-stream-")




def test_revision_log_stream_equals_batch(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    obs = read_table(spark, odd_dir, "indicator_obs")
    _land_in_parts(obs, landing, 4, 3)
    out = os.path.join(scratch, "out")
    # First run sees only the first files; the second resumes and takes the rest.
    run_revision_log(spark, landing, out, "*.parquet", max_files=1)
    # Late copies of rows already seen change nothing.
    obs.limit(50).coalesce(1).write.mode("append").parquet(landing)
    got = run_revision_log(spark, landing, out, "*.parquet", max_files=2)
    expected = jobs.latest_observation_revisions(spark, odd_dir)
    assert normalised_rows(spark_rows(got)) == normalised_rows(spark_rows(expected.select(*got.columns)))


def test_page_stream_in_any_order_equals_batch(spark, odd_dir, scratch):
    pages = read_table(spark, odd_dir, "series_pages")
    catalog = read_table(spark, odd_dir, "indicator_catalog")
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    first, second = pages.randomSplit([1.0, 1.0], 17)
    _land_in_parts(first, landing, 3, 19)
    run_page_ingest(spark, landing, catalog, out, "*.parquet", max_files=1)
    _land_in_parts(second, landing, 3, 23)
    got = run_page_ingest(spark, landing, catalog, out, "*.parquet", max_files=1)
    # A replay of everything already seen changes nothing.
    again = run_page_ingest(spark, landing, catalog, out, "*.parquet", max_files=1)
    expected = jobs.indicator_page_ingest(spark, odd_dir)
    assert normalised_rows(spark_rows(got)) == normalised_rows(spark_rows(expected))
    assert normalised_rows(spark_rows(again)) == normalised_rows(spark_rows(expected))


def test_a_newer_page_without_records_retracts_the_older_one(spark, tables_dir, scratch):
    catalog = read_table(spark, tables_dir, "indicator_catalog")
    code = catalog.first()["api_code"]
    # Made-up responses: one record, then the same page again without any.
    record = f'{{"indicator": {{"id": "{code}"}}, "countryiso3code": "AAA", "date": "2020", "value": 1}}'
    rows = [(k, 1, code, 1, datetime(2024, 1, k), 200, f'[{{"pages": 1}}, [{own}]]') for k, own in ((1, record), (2, ""))]
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    pages = spark.createDataFrame(rows, read_table(spark, tables_dir, "series_pages").schema)
    sizes = []
    for page_id in (1, 2):
        pages.where(f"page_id = {page_id}").coalesce(1).write.mode("append").parquet(landing)
        sizes.append(run_page_ingest(spark, landing, catalog, out, "*.parquet").count())
    assert sizes == [1, 0]
