"""The paged service as a Spark source: ``spark.read`` and ``spark.readStream`` over its pages.

:func:`page_source` makes a data source class around a caller-supplied function that gets one page.
Planning asks each indicator's first pages for the page count; then every page is a partition of its
own, read by the executors. Rows have the layout of stored ``series_pages``.

    spark.dataSource.register(page_source(get_page))
    spark.read.format("indicator_pages").option("codes", "NY.GDP.PCAP.CD,SP.DYN.LE00.IN").load()

As a stream, a micro-batch holds the pages that were added since the last one, and each indicator's
last page so far, which may have been filled up meanwhile; ingest keeps the newest copy of a page.
"""

from __future__ import annotations

import datetime
import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from panelscore.sources.tables import TABLE_SCHEMAS

#: Gets one page: (indicator code, page number) in, (HTTP status, body) out.
GetPage = Callable[[str, int], tuple[int, str]]


@dataclass
class _Page(InputPartition):
    request: int
    code: str
    page: int


class _Pages:
    """What batch and stream readers share: page counts and the reading of one page, with retries."""

    def __init__(self, get_page: GetPage, codes: list[str], tries: int):
        self.get_page, self.codes, self.tries = get_page, codes, tries

    def _answer(self, code: str, page: int) -> tuple[int, str, int | None]:
        """Status, body and page count of the first usable answer, or the last answer and None."""
        status, body = 0, ""
        for _ in range(self.tries):
            status, body = self.get_page(code, page)
            try:
                head = json.loads(body)[0] if status == 200 else {}
            except (ValueError, LookupError, TypeError):
                continue
            if isinstance(head, dict) and "pages" in head:
                return status, body, int(head["pages"])
        return status, body, None

    def page_count(self, code: str) -> int:
        """The page count that the first usable one of a few pages states; 1 if none does."""
        return next((found for page in range(1, self.tries + 1) if (found := self._answer(code, page)[2]) is not None), 1)

    def pages(self, counts: dict[str, int], before: dict[str, int]) -> list[InputPartition]:
        grown = [(k, code) for k, code in enumerate(self.codes, 1) if counts[code] > before.get(code, 0)]
        return [_Page(k, code, page) for k, code in grown for page in range(max(1, before.get(code, 0)), counts[code] + 1)]

    def read_page(self, partition: _Page) -> Iterator[tuple]:
        status, body, _ = self._answer(partition.code, partition.page)
        now = datetime.datetime.now(datetime.timezone.utc)
        name = f"{partition.code}/{partition.page}/{now.isoformat()}".encode()
        page_id = int.from_bytes(hashlib.sha256(name).digest()[:8], "big", signed=True)
        yield page_id, partition.request, partition.code, partition.page, now, status, body


class _BatchReader(_Pages, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.pages({code: self.page_count(code) for code in self.codes}, {})

    def read(self, partition: _Page) -> Iterator[tuple]:
        return self.read_page(partition)


class _StreamReader(_Pages, DataSourceStreamReader):
    """Offsets are the page counts of all indicators."""

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.codes, 0)

    def latestOffset(self) -> dict:
        return {code: self.page_count(code) for code in self.codes}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.pages(end, start)

    def read(self, partition: _Page) -> Iterator[tuple]:
        return self.read_page(partition)


def page_source(get_page: GetPage, name: str = "indicator_pages") -> type[DataSource]:
    """A data source over the pages that ``get_page`` gets.

    Option ``codes`` lists indicator codes, separated by commas; ``tries`` (default 3) is how often a page
    is asked for until an answer is usable. A page that stays unusable gives its last answer, for quarantine.
    """

    class PageSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> T.StructType:
            return TABLE_SCHEMAS["series_pages"]

        def _options(self) -> tuple[GetPage, list[str], int]:
            codes = [code.strip() for code in self.options.get("codes", "").split(",")]
            return get_page, [code for code in codes if code], int(self.options.get("tries", 3))

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _BatchReader(*self._options())

        def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
            return _StreamReader(*self._options())

    return PageSource
