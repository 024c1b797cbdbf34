"""The area dimension from fetched catalogue records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.spec import AGGREGATE_REGION_ID, WORLD_CODE


def area_dimension(area_records: DataFrame, order: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """One row per catalogued area, the earliest fetched record winning; aggregates dropped.

    Records whose region id is exactly the aggregate marker are dropped (a NULL region or id is
    kept), as is the world aggregate. Rows tied on code and the ``order`` columns are copies.
    """
    kept = area_records.where(
        ~F.col("region.id").eqNullSafe(F.lit(AGGREGATE_REGION_ID)) & ~F.col("area_id").eqNullSafe(F.lit(WORLD_CODE))
    )
    first = kept.groupBy("area_id").agg(
        F.min(
            F.struct(
                *order,
                F.col("name"),
                F.col("region.value").alias("region"),
                F.col("income_level.value").alias("income_level"),
            )
        ).alias("_r")
    )
    return first.select(
        F.col("area_id").alias("code"),
        F.col("_r.name").alias("name"),
        F.col("_r.region").alias("region"),
        F.col("_r.income_level").alias("income_level"),
    )
