"""Fetching from a made-up paged service that fails, runs dry and is stopped half-way."""

import collections
import json
import os
import tempfile

import pytest

from panelscore.session import run_folder
from panelscore.sources import read_table
from panelscore.sources.fetch import Answer, fetch_pages
from panelscore.sources.pages import ingest_pages

BAD = Answer(502, "<html>bad gateway</html>")
CODES = {1: "EC.OUT.PCAP.US", 2: "HL.LIFE.EXP.YR", 3: "XX.BAD.CODE", 4: "EC.OUT.PCAP.US", 5: "HL.LIFE.EXP.YR"}
SCHEMA = "request_id long, indicator_code string, last_page int"


def _good(request, page, pages, records=1):
    own = [
        {"indicator": {"id": CODES[request]}, "country": {"value": "Area"}, "countryiso3code": f"R{request}P{page}N{k}", "date": "2020", "value": 0}
        for k in range(records)
    ]
    return Answer(200, json.dumps([{"page": page, "pages": pages}, own]), 100 * request + page)


def _service():
    """The answers of each page, in the order in which they are given; all of it is made up."""
    return {
        (1, 1): [BAD, Answer(200, '[{"page": 1,'), _good(1, 1, 3)], (1, 2): [_good(1, 2, 3, 2)], (1, 3): [BAD, BAD],
        (2, 1): [BAD], (2, 2): [BAD, BAD], (2, 5): [_good(2, 5, 6)], (2, 6): [Answer(200, '[{"pages": 6}, null]', 206)],
        (3, 1): [Answer(200, json.dumps([{"message": [{"id": "120"}]}]))],
        (4, 1): [_good(4, 1, 1), _good(4, 1, 9)], (4, 2): [_good(4, 2, 1)],
    }


EXPECTED = {
    (1, 1): (3, 101, 1), (1, 2): (1, 102, 2), (1, 3): (2, None, 0),
    (2, 1): (1, None, 0), (2, 2): (2, None, 0), (2, 3): (0, None, 0), (2, 4): (0, None, 0), (2, 5): (1, 205, 1), (2, 6): (1, 206, 0),
    (3, 1): (1, None, 0), (4, 1): (1, 401, 1), (5, 1): (0, None, 0),
}


def _caller(log, fail_at=None):
    answers = _service()

    def call(row):
        key = row["request_id"], row["page"]
        if key == fail_at:
            raise RuntimeError("stopped for the test")
        with open(os.path.join(log, f"{key[0]}-{key[1]}"), "a") as file:
            file.write(f"{row['attempt']}\n")
        own = answers.get(key, [])
        return own[row["attempt"]] if row["attempt"] < len(own) else None

    return call


@pytest.fixture()
def log():
    return tempfile.mkdtemp(prefix="panelscore-calls-")


def _outcome(store, requests):
    return {(r.request_id, r.page): (r.calls, r.page_id, r.records) for r in store.outcome(requests).collect()}


def test_every_page_is_called_until_an_answer_is_usable(spark, tables_dir, log):
    requests = spark.createDataFrame([(k, code, 9) for k, code in CODES.items()], SCHEMA)
    store = fetch_pages(requests, _caller(log), run_folder(spark, "fetch"))
    assert _outcome(store, requests) == EXPECTED
    failed = {(r.request_id, r.page) for r in store.failed_pages(requests).collect()}
    assert failed == {key for key, (_, page_id, _) in EXPECTED.items() if page_id is None}
    landed = ingest_pages(store.landed_pages(), read_table(spark, tables_dir, "indicator_catalog")).collect()
    assert {r.country_code for r in landed} == {"R1P1N0", "R1P2N0", "R1P2N1", "R2P5N0", "R4P1N0"}


def test_a_stopped_run_calls_only_what_is_not_stored(spark, log):
    requests = spark.createDataFrame([(k, code, 9) for k, code in CODES.items()], SCHEMA)
    path = run_folder(spark, "fetch")
    with pytest.raises(Exception, match="stopped for the test"):
        fetch_pages(requests, _caller(log, fail_at=(1, 2)), path, calls_per_job=1)
    stored = spark.read.parquet(f"{path}/answers").count()
    assert stored > 0
    store = fetch_pages(requests, _caller(log), path)
    assert _outcome(store, requests) == EXPECTED
    fetch_pages(requests, _caller(log), path)
    calls = collections.Counter()
    for name in os.listdir(log):
        with open(os.path.join(log, name)) as file:
            calls.update((name, attempt) for attempt in file.read().split())
    twice = [key for key, times in calls.items() if times > 1]
    assert len(twice) <= 1  # at most the call that was under way when its neighbour failed


def test_no_requests(spark):
    requests = spark.createDataFrame([], "request_id long, indicator_code string")
    store = fetch_pages(requests, lambda row: None, run_folder(spark, "fetch"))
    assert store.outcome(requests).count() == store.landed_pages().count() == 0
