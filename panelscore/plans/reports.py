"""League-table reports over the score fact: ranking, summaries, movers and thresholds.

The scored panel and the score fact hold exactly one row per (area, year) (the clean panel keeps
one current version per key), so within one year, or within a group of one year's rows, the
number of distinct areas is the number of rows; counts below rely on that instead of a
distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions import cents, round_half_even
from panelscore.functions.expressions import sort_bounded
from panelscore.functions.means import mean_score, mean_score_half_even
from panelscore.operators.order_stats import score_cents_histogram, score_percentiles
from panelscore.operators.ranking import global_rank
from panelscore.spec import DEFAULT_SPEC, PanelSpec


def latest_rows(df: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of the table-wide latest year (a literal, so year partitions prune statically)."""
    return df.where(F.col(spec.period) == F.lit(latest_year))


def latest_ranking(fact: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year league table with a global rank; ties share a rank and leave gaps."""
    latest = latest_rows(fact, latest_year, spec)
    return (
        global_rank(latest)
        .select(spec.entity, spec.name, "region", "income_level", "score", "cluster_name", "global_rank")
        .orderBy(F.col("score").desc(), F.col(spec.entity).asc())
    )


def region_summary(scored: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year score statistics per region (NULL region its own group), best first."""
    summary = (
        latest_rows(scored, latest_year, spec)
        .groupBy("region")
        .agg(
            mean_score_half_even().alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count(spec.entity).alias("num_countries"),
        )
    )
    return sort_bounded(summary, F.col("avg_score").desc(), F.col("region").asc_nulls_last())


def yearly_trend(scored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rounded mean score and distinct areas tracked per year."""
    trend = scored.groupBy(spec.period).agg(
        mean_score_half_even().alias("global_avg_score"), F.count(spec.entity).alias("countries_tracked")
    )
    return sort_bounded(trend, spec.period)


def region_trends(scored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Unrounded mean score per region and year; a NULL region is a group of its own."""
    return scored.groupBy("region", spec.period).agg(mean_score().alias("score"))


def before_after(movers: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Start and end scores of the movers as two rows each."""
    ends = [F.struct(F.lit(name).alias("endpoint"), F.col(f"score_{name}").alias("score")) for name in ("start", "end")]
    return movers.select(spec.entity, spec.name, F.explode(F.array(*ends)).alias("e"), "improvement").select(
        spec.entity, spec.name, "e.endpoint", "e.score", "improvement"
    )


def segment_summary(fact: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year size and score statistics per segment, best segment first."""
    summary = (
        latest_rows(fact, latest_year, spec)
        .groupBy("cluster_name")
        .agg(
            F.count(spec.entity).alias("num_countries"),
            mean_score_half_even().alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    return sort_bounded(summary, F.col("avg_score").desc(), F.col("cluster_name").asc_nulls_last())


def top_improvers(movers: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The stored movers as a report, biggest gain first."""
    return movers.orderBy(F.col("improvement").desc(), F.col(spec.entity).asc()).select(
        spec.name, "score_start", "score_end", "improvement"
    )


def bottom_quartile(fact: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year rows at or below that year's continuous 25th percentile, lowest first.

    The percentile comes from the bounded score-cents histogram; rows are compared in cents.
    """
    latest = latest_rows(fact, latest_year, spec)
    q = score_percentiles(score_cents_histogram(latest), {"p25": 0.25}, per_unit=1.0)
    threshold_cents = q.select("p25").scalar()
    return (
        latest.where(cents("score").cast("double") <= threshold_cents)
        .orderBy(F.col("score").asc(), F.col(spec.entity).asc())
        .select(spec.name, "score", "cluster_name", "region")
    )


def top_by_gdp(fact: DataFrame, latest_year: int, n: int = 30, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year top ``n`` by output per head rounded to whole units, ties by code."""
    gdp = "gdp_per_capita_usd"
    return (
        latest_rows(fact, latest_year, spec)
        .where(F.col(gdp).isNotNull())
        .withColumn(gdp, round_half_even(gdp, 0))
        .orderBy(F.col(gdp).desc(), F.col(spec.entity).asc())
        .limit(n)
        .select(spec.name, gdp, "score", "cluster_name")
    )


def trend_line(scored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Unrounded mean score per year."""
    return sort_bounded(scored.groupBy(spec.period).agg(mean_score().alias("avg_score")), spec.period)


def income_summary(scored: DataFrame, latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year score statistics per income group (NULL group kept), best group first."""
    summary = (
        latest_rows(scored, latest_year, spec)
        .groupBy("income_level")
        .agg(
            mean_score_half_even().alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count(spec.entity).alias("num_countries"),
        )
    )
    return sort_bounded(summary, F.col("avg_score").desc(), F.col("income_level").asc_nulls_last())


def segment_feature_profile(fact: DataFrame, latest_year: int, features: list[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year mean of each imputed indicator and of the score per segment, in segment order.

    Describes what each segment stands for: the typical output per head, growth, life span and
    so on of its members.
    """
    profile = (
        latest_rows(fact, latest_year, spec)
        .groupBy("cluster_id", "cluster_name")
        .agg(F.count(spec.entity).alias("num_countries"), *[F.avg(f).alias(f) for f in features], mean_score().alias("avg_score"))
    )
    return sort_bounded(profile, F.col("cluster_id").asc_nulls_last())
