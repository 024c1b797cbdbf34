"""The stored observation state: current value per (indicator, area, year), versioned.

Each merge reads the latest version, folds in newly parsed page observations (newest fetch wins,
new rows on ties) and writes the result as the next version under ``<root>/version=<n>``. A table
is never overwritten while it is read, readers always see a complete version, and merging the
same input again yields an identical next version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.revisions import merge_observations

STATE_COLUMNS = ["indicator", "country_code", "country_name", "year", "value", "fetched_at"]


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.parquet(root).agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row[0] is None else int(row[0])


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/version={version}").select(*STATE_COLUMNS)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{root}/version={version}")


def upsert_observations(spark: SparkSession, root: str, new_rows: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge ``new_rows`` into the stored state and return the newly written version.

    When the state does not exist yet, ``initial`` (current values from the observation log)
    becomes version 0 first.
    """
    version = latest_version(spark, root)
    if version is None:
        if initial is None:
            raise ValueError(f"no stored observation state under {root} and no initial state given")
        write_version(initial, root, 0)
        version = 0
    old = spark.read.parquet(f"{root}/version={version}").select(*STATE_COLUMNS)
    write_version(merge_observations(old, new_rows), root, version + 1)
    return spark.read.parquet(f"{root}/version={version + 1}").select(*STATE_COLUMNS)
