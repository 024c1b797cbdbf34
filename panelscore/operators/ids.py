"""Dense row numbers in a global order without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.session import checkpoint_root

_ROW_BITS = 33


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order (the order must be total).

    A range-partitioned sort tags each row with (partition, position); the sorted, tagged rows
    are checkpointed to the shared checkpoint folder so that a recomputed partition can never
    renumber. Per-partition row counts (one row per partition) give each partition's offset.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(id_col, (F.col("_offset") + local + F.lit(start)).cast("long"))
        .drop("_part", "_offset", "_mid")
    )
