"""Numbers behind the profile charts: score histogram, segment means, movers, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.functions.expressions import sort_bounded
from panelscore.functions.means import mean_score
from panelscore.operators.order_stats import score_cents_histogram, score_percentiles
from panelscore.plans.reports import latest_rows
from panelscore.spec import DEFAULT_SPEC, PanelSpec


def score_distribution(
    spark: SparkSession, scored: DataFrame, latest_year: int, bins: int = 30, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Equal-width histogram of latest-year scores from minimum to maximum, with their median.

    Bin membership is decided in integer cents, so a score on an inner edge always goes to the
    upper bin and the maximum to the last bin. Equal scores span score - 0.5 to score + 0.5.
    Empty bins appear with n = 0.
    """
    hist = score_cents_histogram(latest_rows(scored, latest_year, spec)).persist()
    stats = score_percentiles(hist, {"median": 0.5}).first()
    schema = T.StructType(
        [
            T.StructField("bin", T.IntegerType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("median", T.DoubleType()),
        ]
    )
    if stats is None:
        return spark.createDataFrame([], schema)
    lo_c, hi_c, median = int(stats["min_c"]), int(stats["max_c"]), float(stats["median"])
    if hi_c > lo_c:
        lo, width = lo_c / 100.0, (hi_c - lo_c) / 100.0 / bins
        span_c = hi_c - lo_c
        bin_of = F.least(F.floor((F.col("_c") - F.lit(lo_c)) * F.lit(bins) / F.lit(span_c)), F.lit(bins - 1))
    else:
        lo, width = lo_c / 100.0 - 0.5, 1.0 / bins
        bin_of = F.lit(bins // 2)
    counts = hist.groupBy(bin_of.cast("int").alias("bin")).agg(F.sum("_cnt").alias("n"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    table = (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.lit(median).alias("median"),
        )
    )
    return sort_bounded(table, "bin")


def segment_means(fact: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Unrounded latest-year mean score per segment, best first."""
    means = latest_rows(fact, latest_year, spec).groupBy("cluster_name").agg(mean_score().alias("avg_score"))
    return sort_bounded(means, F.col("avg_score").desc(), F.col("cluster_name").asc_nulls_last())


def improver_bars(movers: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The movers in ascending order of gain, for a horizontal bar chart."""
    return movers.orderBy(F.col("improvement").asc(), F.col(spec.entity).desc()).select(spec.name, "improvement")


def feature_correlation(scored: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson r for each pair (a, b) with b at or before a, over rows where both are present.

    Each row is read once and gives one pair of values per pair of variables; these are summed per pair,
    so the aggregate stays small however many variables there are. r is NULL for fewer than two rows or
    a constant side; the diagonal is exactly 1 otherwise.
    """
    places = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(len(variables)) for j in range(i + 1)]
    values = scored.select(F.array(*[F.col(v).cast("double") for v in variables]).alias("v"), F.inline(F.array(*places)))
    both = values.select("i", "j", F.get("v", "i").alias("x"), F.get("v", "j").alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    moments = both.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy")
    )
    names = F.array(*[F.lit(v) for v in variables])
    pairs = scored.sparkSession.range(1).select(F.inline(F.array(*places)))
    agg = pairs.join(moments, ["i", "j"], "left").withColumns({"feature_a": F.get(names, "i"), "feature_b": F.get(names, "j")})
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(
        defined,
        F.when(F.col("feature_a") == F.col("feature_b"), F.lit(1.0)).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy")))))
        ),
    )
    return sort_bounded(agg, "i", "j").select("feature_a", "feature_b", r.alias("r"))


def segment_shares(fact: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year rows per segment and their share of the total, to one place (half-even)."""
    counts = latest_rows(fact, latest_year, spec).where(F.col("cluster_name").isNotNull()).groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.select(F.sum("n")).scalar()
    shares = counts.select("cluster_name", "n", (F.rint(F.col("n") * F.lit(1000.0) / total) / F.lit(10.0)).alias("pct"))
    return sort_bounded(shares, F.col("n").desc(), F.col("cluster_name").asc())
