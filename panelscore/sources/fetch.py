"""Fetching every page of a paged service as a resumable, distributed work queue.

The queue's state is the stored answers themselves. Each round works out from them which pages are
still open, calls each of those once on the executors, and stores what came back; it stops when no
page is open. A page is open until it has a usable answer or the service has no other answer for it,
so a failed page never holds up the others, and a run that was stopped goes on with what is missing.

How many pages a request has is read from its lowest page with a usable answer. While the first pages
fail, higher ones are tried, twice as far in each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.sources.pages import quarantine_reason, records_text
from panelscore.sources.tables import TABLE_SCHEMAS

#: Pages tried for a page count while none has a usable answer, for requests that name no ``last_page``.
LAST_PAGE = 1024
#: Calls whose answers are stored together; a stop loses at most the calls under way.
CALLS_PER_JOB = 100_000

KEY = ["request_id", "page"]
_CALLED = "request_id long, indicator_code string, page int, attempt int, page_id long, fetched_at timestamp, http_status int, body string"
_STORED = f"{_CALLED}, usable boolean, pages int, records int"


class Answer(NamedTuple):
    """What the service said: an HTTP status and a body; ``page_id`` names the response, if the service does."""

    status: int
    body: str | None
    page_id: int | None = None


#: Calls the service for one page, given as a dict with ``request_id``, ``indicator_code``, ``page``, ``attempt``
#: (from 0) and any columns the caller attached. None means that there is nothing more to get for this page.
Call = Callable[[dict], Answer | None]


def _call_all(call: Call):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime

        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                answer = call(row)
                own = {name: row[name] for name in ("request_id", "indicator_code", "page", "attempt")}
                if answer is not None:
                    now = datetime.datetime.now(datetime.timezone.utc)
                    own |= {"page_id": answer.page_id, "fetched_at": now, "http_status": answer.status, "body": answer.body}
                yield pa.RecordBatch.from_pylist([own], schema=_ARROW)

    return run


_ARROW = pa.schema(
    [("request_id", pa.int64()), ("indicator_code", pa.string()), ("page", pa.int32()), ("attempt", pa.int32()), ("page_id", pa.int64())]
    + [("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("body", pa.string())]
)


class FetchStore:
    """The stored answers of one fetch run, under a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path}/answers"
        spark.createDataFrame([], _STORED).write.mode("append").parquet(self.path)

    def answers(self) -> DataFrame:
        return self.spark.read.schema(_STORED).parquet(self.path)

    def add(self, called: DataFrame) -> None:
        """Store answers with what later steps need of their bodies; only usable bodies are kept."""
        status, body = F.col("http_status"), F.col("body")
        usable = status.isNotNull() & quarantine_reason(status, body).isNull()
        called.select(
            *[name for name in _ARROW.names if name not in ("page_id", "body")],
            F.when(status.isNotNull(), F.coalesce("page_id", F.xxhash64("request_id", "page", "attempt", "fetched_at"))).alias("page_id"),
            F.when(usable, body).alias("body"),
            usable.alias("usable"),
            F.when(usable, F.get_json_object(body, "$[0].pages").try_cast("int")).alias("pages"),
            F.when(usable, F.coalesce(F.json_array_length(records_text(body)), F.lit(0))).alias("records"),
        ).write.mode("append").parquet(self.path)

    def called_pages(self) -> DataFrame:
        """(request_id, page, calls, settled, answer) of every page called so far; bodies are not read."""
        answer = F.when(F.col("usable"), F.struct("page_id", "pages", "records"))
        return self.answers().groupBy(*KEY).agg(
            F.count("http_status").cast("int").alias("calls"),
            F.bool_or(F.col("usable") | F.col("http_status").isNull()).alias("settled"),
            F.max(answer).alias("answer"),
        )

    def page_counts(self, requests: DataFrame) -> DataFrame:
        """(request_id, indicator_code, last, upto) of every request: its page count, once known, and the pages to settle next."""
        pages = self.called_pages().groupBy("request_id").agg(
            F.min(F.when(F.col("answer").isNotNull(), F.struct("page", "answer.pages"))).alias("lowest"),
            F.min(F.when(~F.col("settled"), F.col("page"))).alias("open"),
            F.max("page").alias("tried"),
        )
        limit = F.col("last_page") if "last_page" in requests.columns else F.lit(LAST_PAGE)
        asked = requests.select("request_id", "indicator_code", F.greatest(limit, F.lit(1)).cast("int").alias("limit"))
        lowest = F.col("lowest.page")
        known = lowest.isNotNull() & (F.col("open").isNull() | (F.col("open") > lowest))
        none = lowest.isNull() & F.col("open").isNull() & (F.col("tried") >= F.col("limit"))
        last = F.when(known, F.greatest("lowest.pages", F.lit(1))).when(none, F.lit(1))
        tried = F.coalesce("tried", F.lit(0))
        further = F.when(F.col("open").isNotNull() | lowest.isNotNull(), tried).otherwise(F.least(F.greatest(2 * tried, F.lit(1)), "limit"))
        return asked.join(pages, "request_id", "left").select(
            "request_id", "indicator_code", last.alias("last"), F.coalesce(last, further).alias("upto")
        )

    def open_pages(self, requests: DataFrame) -> DataFrame:
        """(request_id, indicator_code, page, attempt) of every page to call next."""
        due = self.page_counts(requests).select("request_id", "indicator_code", F.explode(F.sequence(F.lit(1), "upto")).alias("page"))
        called = self.called_pages().select(*KEY, "calls", "settled")
        return due.join(called, KEY, "left").where(~F.coalesce("settled", F.lit(False))).select(
            *KEY[:1], "indicator_code", "page", F.coalesce("calls", F.lit(0)).alias("attempt")
        )

    def outcome(self, requests: DataFrame) -> DataFrame:
        """(request_id, page, calls, page_id, records) of every page from 1 to the request's last."""
        counts = self.page_counts(requests)
        pages = counts.select("request_id", F.explode(F.sequence(F.lit(1), F.coalesce("last", F.lit(1)))).alias("page"))
        return pages.join(self.called_pages(), KEY, "left").select(
            *KEY, F.coalesce("calls", F.lit(0)).alias("calls"), "answer.page_id", F.coalesce("answer.records", F.lit(0)).alias("records")
        )

    def failed_pages(self, requests: DataFrame) -> DataFrame:
        """(request_id, page, calls) of the pages that gave no usable answer."""
        return self.outcome(requests).where(F.col("page_id").isNull()).select(*KEY, "calls")

    def landed_pages(self) -> DataFrame:
        """Every usable answer, in the layout of stored ``series_pages``."""
        return self.answers().where("usable").select(*TABLE_SCHEMAS["series_pages"].fieldNames())


def fetch_pages(
    requests: DataFrame,
    call: Call,
    path: str,
    attach: Callable[[DataFrame], DataFrame] = lambda pages: pages,
    calls_per_job: int = CALLS_PER_JOB,
) -> FetchStore:
    """Fetch every page of every request, storing all answers under ``path``; run again after a stop to go on.

    ``requests`` has one row per ``request_id`` with its ``indicator_code``, and may name a ``last_page``
    beyond which no page count is looked for. ``attach`` may add columns that ``call`` needs to the pages
    about to be called, such as an address.
    """
    store = FetchStore(requests.sparkSession, path)
    while True:
        due = store.open_pages(requests).persist()
        try:
            number = due.count()
            jobs = -(-number // calls_per_job)
            for k in range(jobs):
                own = due.where(F.pmod(F.xxhash64(*KEY), F.lit(jobs)) == k)
                # Deal pages out evenly: calls take long, whatever request they belong to.
                store.add(attach(own).repartition(*KEY).mapInArrow(_call_all(call), _CALLED))
        finally:
            due.unpersist()  # a stopped run must not leave its list of open pages to the next one
        if not number:
            return store
