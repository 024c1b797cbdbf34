"""A star schema kept as Parquet tables under one folder, with the sinks the pipelines use.

Tables: ``dim_country``, ``dim_year``, ``fact_economic`` (raw wide panel, partitioned by year),
``fact_scores`` (the score fact) and ``most_improved`` (movers), plus ``page_quarantine``.
CSV exports go to ``exports/<name>``. All writes are whole-table Spark writes, so they run in
parallel on the executors and a rerun with the same inputs leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from panelscore.spec import FEATURES

_FEATURE_FIELDS = [T.StructField(f, T.DoubleType()) for f in FEATURES]

STAR_SCHEMA: dict[str, T.StructType] = {
    "dim_country": T.StructType(
        [
            T.StructField("code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("income_level", T.StringType()),
        ]
    ),
    "dim_year": T.StructType([T.StructField("year", T.IntegerType())]),
    "fact_economic": T.StructType(
        [T.StructField("country_code", T.StringType()), T.StructField("country_name", T.StringType()), T.StructField("year", T.IntegerType()), *_FEATURE_FIELDS]
    ),
    "fact_scores": T.StructType(
        [
            T.StructField("country_code", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("income_level", T.StringType()),
            T.StructField("year", T.IntegerType()),
            *_FEATURE_FIELDS,
            T.StructField("score", T.DoubleType()),
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("cluster_name", T.StringType()),
        ]
    ),
    "most_improved": T.StructType(
        [
            T.StructField("country_code", T.StringType()),
            T.StructField("country_name", T.StringType()),
            T.StructField("score_start", T.DoubleType()),
            T.StructField("score_end", T.DoubleType()),
            T.StructField("improvement", T.DoubleType()),
        ]
    ),
}

PARTITIONS = {"fact_economic": ["year"], "fact_scores": ["year"]}

# Read-side stand-in for a quoted empty field, so that empty strings and NULLs stay distinct.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, UTF-8, NULL as an empty field and empty text as "" (quotes doubled)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back to the same rows."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    fixes = {
        f.name: F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixes) if fixes else df


class Warehouse:
    """Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], STAR_SCHEMA[name])

    def _writer(self, df: DataFrame, name: str, mode: str):
        w = df.write.mode(mode)
        if name in PARTITIONS:
            w = w.partitionBy(*PARTITIONS[name])
        return w

    def reset(self, names: list[str] | None = None) -> None:
        """Drop and recreate tables as empty, typed tables."""
        for name in names or list(STAR_SCHEMA):
            self._writer(self._empty(name), name, "overwrite").parquet(self.path(name))

    def ensure(self, names: list[str]) -> None:
        """Create tables that do not exist yet; existing ones are left as they are."""
        for name in names:
            if not self.exists(name):
                self._writer(self._empty(name), name, "overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = STAR_SCHEMA.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def append(self, name: str, df: DataFrame) -> None:
        cols = STAR_SCHEMA[name].fieldNames() if name in STAR_SCHEMA else df.columns
        self._writer(df.select(*cols), name, "append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, so reruns are idempotent."""
        cols = STAR_SCHEMA[name].fieldNames() if name in STAR_SCHEMA else df.columns
        self._writer(df.select(*cols), name, "overwrite").parquet(self.path(name))

    def insert_ignore(self, name: str, rows: DataFrame, key: list[str]) -> None:
        """Append only rows whose key the table lacks; existing rows are never overwritten.

        ``rows`` must hold one row per key already (the first record of each).
        """
        if self.exists(name):
            existing = self.read(name).select(*key)
            rows = rows.join(existing, key, "left_anti")
        self.append(name, rows)

    def export_csv(self, name: str, df: DataFrame) -> str:
        path = f"{self.root}/exports/{name}"
        write_csv(df, path)
        return path
