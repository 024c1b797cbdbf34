"""Typed readers for the panel's stored tables.

Every table is one Parquet dataset under a tables folder, read with an explicit schema so that
scans skip inference and prune columns and filters at the file level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelscore.spec import FEATURES

_CODED = T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "area_records": T.StructType(
        [
            T.StructField("area_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("region", _CODED),
            T.StructField("income_level", _CODED),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "indicator_obs": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("indicator", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "panel_facts": T.StructType(
        [
            T.StructField("country_code", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("year", T.IntegerType()),
            *[T.StructField(f, T.DoubleType()) for f in FEATURES],
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "series_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("request_id", T.LongType()),
            T.StructField("indicator_code", T.StringType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "catalogue_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("request_id", T.LongType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "indicator_catalog": T.StructType(
        [
            T.StructField("indicator", T.StringType()),
            T.StructField("api_code", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    ),
    "dashboard_selections": T.StructType(
        [
            T.StructField("selection_id", T.LongType()),
            T.StructField("years", T.ArrayType(T.IntegerType())),
            T.StructField("area_codes", T.ArrayType(T.StringType())),
            T.StructField("regions", T.ArrayType(T.StringType())),
            T.StructField("name_search", T.StringType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of ``<name>.parquet`` datasets."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
