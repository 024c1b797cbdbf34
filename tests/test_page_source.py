"""The paged service as a Spark source, batch and stream, over a made-up service kept in a folder."""

import json
import os
import tempfile

import pytest

from panelscore.session import run_folder
from panelscore.sources import read_table
from panelscore.sources.page_source import page_source
from panelscore.sources.pages import ingest_pages

FIRST, SECOND = "EC.OUT.PCAP.US", "HL.LIFE.EXP.YR"


@pytest.fixture()
def service():
    """A folder whose files are the answers; the service is made up for the test."""
    return tempfile.mkdtemp(prefix="panelscore-service-")


def _publish(folder, code, pages):
    for page, areas in enumerate(pages, 1):
        records = [
            {"indicator": {"id": code}, "country": {"value": a}, "countryiso3code": a, "date": "2020", "value": page} for a in areas
        ]
        with open(os.path.join(folder, f"{code}-{page}"), "w") as file:
            json.dump([{"page": page, "pages": len(pages)}, records], file)


def _get_page(folder):
    def get(code, page):
        path = os.path.join(folder, f"{code}-{page}")
        if (code, page) == (SECOND, 1) or not os.path.exists(path):
            return 502, "<html>bad gateway</html>"
        with open(path) as file:
            return 200, file.read()

    return get


def test_batch_reads_one_partition_per_page(spark, tables_dir, service):
    _publish(service, FIRST, ["AB", "C", "D"])
    _publish(service, SECOND, ["E", "FG"])
    spark.dataSource.register(page_source(_get_page(service)))
    pages = spark.read.format("indicator_pages").option("codes", f"{FIRST}, {SECOND}").load()
    assert pages.rdd.getNumPartitions() == 5
    assert sorted((r.request_id, r.page, r.http_status) for r in pages.collect()) == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 502), (2, 2, 200)]
    rows = ingest_pages(pages, read_table(spark, tables_dir, "indicator_catalog")).collect()
    assert {r.country_code for r in rows} == set("ABCDFG")


def test_stream_reads_what_was_added(spark, service):
    spark.dataSource.register(page_source(_get_page(service), name="growing_pages"))
    out = run_folder(spark, "page-stream")

    def run():
        stream = spark.readStream.format("growing_pages").option("codes", FIRST).load()
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/progress").option("path", f"{out}/pages")
        query.trigger(availableNow=True).start().awaitTermination()
        return sorted((r.page, len(json.loads(r.body)[1])) for r in spark.read.parquet(f"{out}/pages").collect())

    _publish(service, FIRST, ["AB", "C"])
    assert run() == [(1, 2), (2, 1)]
    assert run() == [(1, 2), (2, 1)]
    _publish(service, FIRST, ["AB", "CX", "D"])
    assert run() == [(1, 2), (2, 1), (2, 2), (3, 1)]
