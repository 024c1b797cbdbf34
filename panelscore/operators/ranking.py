"""Global rank of two-place scores without an unpartitioned window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions import cents
from panelscore.operators.order_stats import score_cents_histogram


def global_rank(df: DataFrame, score: str = "score", rank_col: str = "global_rank") -> DataFrame:
    """rank = 1 + number of rows with a strictly higher score (ties share, gaps follow).

    ``score`` must hold two-place scores in [0, 100], as the composite score does; then counts per
    score cent form a table of at most 10,001 rows, a running sum over it gives each cent's rank,
    and that bounded table is broadcast back to the rows, so even a score shared by a third of all
    rows never concentrates in one task.
    """
    hist = score_cents_histogram(df, score)
    higher = Window.orderBy(F.col("_c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "_c", (F.coalesce(F.sum("_cnt").over(higher), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return df.withColumn("_c", cents(score)).join(F.broadcast(ranks), "_c", "left").drop("_c")
