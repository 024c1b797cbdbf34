"""Landed indicator API responses: validation, quarantine and record extraction.

A response body is a JSON array ``[metadata, records]``. A copy of a page is usable when its
status is 200 and its second element is an array; for each (request, page) only the newest usable
copy counts. Records are parsed with an explicit schema straight from the body text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one observation record in a response body.
RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("indicator", T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])),
            T.StructField("country", T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])),
            T.StructField("countryiso3code", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
)

# Fields of one area record in a catalogue response body.
AREA_RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("region", T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])),
            T.StructField("incomeLevel", T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])),
        ]
    )
)


def records_text(body: Column) -> Column:
    """The second element of the envelope as JSON text; NULL when absent."""
    return F.get_json_object(body, "$[1]")


def is_array(text: Column) -> Column:
    """Whether the text is one JSON array and nothing else; parsers ignore what follows its end."""
    inside = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.json_array_length(text).isNotNull() & F.coalesce(inside == 2, F.lit(False))


def quarantine_reason(status: Column, body: Column) -> Column:
    """Why a landed page cannot be used, or NULL when it can (an empty envelope is usable)."""
    first_keys = F.json_object_keys(F.get_json_object(body, "$[0]"))
    return (
        F.when(status != F.lit(200), F.lit("http_status"))
        .when(~is_array(body), F.lit("malformed"))
        .when(F.coalesce(F.array_contains(first_keys, F.lit("message")), F.lit(False)), F.lit("error_message"))
    )


def page_quarantine(pages: DataFrame) -> DataFrame:
    """One row per landed page that cannot be used, with the reason."""
    flagged = pages.select(
        "page_id", "request_id", "page", "http_status", quarantine_reason(F.col("http_status"), F.col("body")).alias("reason")
    ).where(F.col("reason").isNotNull())
    # Repeated landings of one page_id are exact copies: keep one.
    return flagged.groupBy("page_id").agg(
        F.first("request_id").alias("request_id"),
        F.first("page").alias("page"),
        F.first("http_status").alias("http_status"),
        F.first("reason").alias("reason"),
    )


def counting_copies(pages: DataFrame, record_schema: T.ArrayType = RECORD_SCHEMA) -> DataFrame:
    """The newest usable copy of each (request, page), parsed: latest landing, then largest page id.

    A copy is usable when its status is 200 and its whole body is an array with an array of records
    second. Bodies are parsed where they are read; only the ``records`` that later steps need are
    shuffled, and copies of one page collapse before the shuffle.
    """
    body = F.col("body")
    usable = pages.where((F.col("http_status") == F.lit(200)) & is_array(body) & is_array(records_text(body)))
    parsed = usable.select(
        "request_id", "page", F.struct("fetched_at", "page_id", F.from_json(records_text(body), record_schema).alias("records")).alias("_copy")
    )
    return parsed.groupBy("request_id", "page").agg(F.max("_copy").alias("_copy")).select("request_id", "page", "_copy.*")


def page_records(copies: DataFrame, catalog: DataFrame, carried: tuple[str, ...] = ("page_id", "fetched_at")) -> DataFrame:
    """Valid records of parsed page copies, with the catalogue's indicator column name.

    Records need a known indicator code, a non-empty area code and a non-NULL value; zero stays.
    The ``carried`` columns tell which copy each record came from.
    """
    records = copies.select(*carried, F.explode("records").alias("r")).select(
        *carried,
        F.col("r.indicator.id").alias("api_code"),
        F.col("r.countryiso3code").alias("country_code"),
        F.col("r.country.value").alias("country_name"),
        F.col("r.date").try_cast("int").alias("year"),
        F.col("r.value").alias("value"),
    ).where(
        F.col("value").isNotNull()
        & ~F.isnan("value")
        & F.col("country_code").isNotNull()
        & (F.col("country_code") != F.lit(""))
        & F.col("year").isNotNull()
    )
    lookup = F.broadcast(catalog.select("api_code", "indicator"))
    return records.join(lookup, "api_code").drop("api_code")


def latest_records(records: DataFrame) -> DataFrame:
    """One record per (indicator, area, year): the one from the latest copy, then larger page id."""
    keys = ["indicator", "country_code", "year"]
    best = records.groupBy(*keys).agg(
        F.max(F.struct("fetched_at", "page_id", "country_name", "value")).alias("_r")
    )
    return best.select(
        "indicator",
        "country_code",
        F.col("_r.country_name").alias("country_name"),
        "year",
        F.col("_r.value").alias("value"),
        F.col("_r.fetched_at").alias("fetched_at"),
    )


def ingest_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validated long observations from every counting page copy, with their landing time."""
    return latest_records(page_records(counting_copies(pages), catalog))


def catalogue_records(pages: DataFrame) -> DataFrame:
    """Area records of every counting catalogue page, with their place: landing time, page id, position."""
    copies = counting_copies(pages, AREA_RECORD_SCHEMA)
    return copies.select("fetched_at", "page_id", F.posexplode("records").alias("position", "r")).select(
        F.col("r.id").alias("area_id"),
        F.col("r.name").alias("name"),
        F.col("r.region").alias("region"),
        F.col("r.incomeLevel").alias("income_level"),
        "fetched_at",
        "page_id",
        "position",
    ).where(F.col("area_id").isNotNull())


def catalogue_quarantine(pages: DataFrame) -> DataFrame:
    """One row per catalogue page copy without usable records, with the reason."""
    missing = F.when(~is_array(records_text(F.col("body"))), F.lit("no_records"))
    reason = F.coalesce(quarantine_reason(F.col("http_status"), F.col("body")), missing)
    return pages.select("page_id", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()
