"""Published scores and their report per region and year, kept up to date change by change.

Each refresh stores only the scores that differ from the published ones. The report's state is a count
of areas per region, year and hundredth of a score: a changed score takes one area out of its old count
and puts one into the new, so a group's mean and extremes follow without reading its other scores, also
when a score is withdrawn. Only groups with a change are written again.

A refresh is a version; it counts once its part of the report is written, which happens last. What a
stopped refresh left behind is not read, and the next one replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.expressions import cents
from panelscore.operators.areas import area_dimension
from panelscore.operators.panel import clean_panel
from panelscore.plans.incremental import merge_new_values
from panelscore.plans.saved_model import save_model, score_with_model
from panelscore.sources.pages import ingest_pages

KEY = ["country_code", "year"]
SCORES = "country_code string, year int, region string, score double, old_region string, old_score double, version int"
COUNTS = "region string, year int, cent long, areas long, version int"
REPORT = (
    "region string, year int, avg_score double, min_score double, max_score double, "
    "num_countries long, num_changed long, version int"
)


class PublishedScores:
    """The stored scores and report under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, table: str, schema: str, version: int) -> DataFrame:
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        return rows.parquet(f"{self.root}/{table}/version=*").where(F.col("version") <= version)

    def _write(self, rows: DataFrame, table: str, version: int) -> None:
        rows.drop("version").write.mode("overwrite").parquet(f"{self.root}/{table}/version={version}")

    def version(self) -> int:
        """Number of the last whole refresh; 0 after the first publication."""
        return self._read("report", REPORT, 2**31 - 1).select(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def scores(self, version: int | None = None) -> DataFrame:
        """(country_code, year, region, score) as published."""
        rows = self._read("scores", SCORES, self.version() if version is None else version)
        newest = rows.groupBy(*KEY).agg(F.max(F.struct("version", "region", "score")).alias("new"))
        return newest.where("new.score is not null").select(*KEY, "new.region", "new.score")

    def _groups(self, version: int) -> DataFrame:
        newest = self._read("report", REPORT, version).groupBy("region", "year")
        figures = ["version", "avg_score", "min_score", "max_score", "num_countries", "num_changed"]
        return newest.agg(F.max(F.struct(*figures)).alias("new")).select("region", "year", "new.*")

    def report(self) -> DataFrame:
        """One row per region and year; ``num_changed`` counts the scores that the last refresh changed."""
        version = self.version()
        changed = F.when(F.col("version") == version, F.col("num_changed")).otherwise(F.lit(0)).alias("num_changed")
        columns = ["region", "year", "avg_score", "min_score", "max_score", "num_countries"]
        return self._groups(version).where("num_countries > 0").select(*columns, changed)

    def _apply(self, changed: DataFrame, counts: DataFrame, version: int, first: bool = False) -> None:
        """Write the groups that ``changed`` scores touch, from their stored ``counts``."""
        names = ["region", "year", "cent", "areas", "changed"]
        gone = F.col("score").isNull().cast("int")
        into = changed.where("score is not null").select("region", "year", cents("score"), F.lit(1), F.lit(int(not first))).toDF(*names)
        out_of = changed.where("old_score is not null").select("old_region", "year", cents("old_score"), F.lit(-1), gone).toDF(*names)
        whole = counts.select("region", "year", "cent", "areas", F.lit(0).alias("changed")).unionByName(into).unionByName(out_of)
        whole = whole.groupBy("region", "year", "cent").agg(F.sum("areas").alias("areas"), F.sum("changed").alias("changed"))
        self._write(whole.select(*names), "counts", version)
        held = F.when(F.col("areas") > 0, F.col("cent"))
        stored = self.spark.read.parquet(f"{self.root}/counts/version={version}")
        self._write(
            stored.groupBy("region", "year").agg(
                (F.rint(F.try_divide(F.sum(F.col("cent") * F.col("areas")), F.sum("areas"))) / 100.0).alias("avg_score"),
                (F.min(held) / 100.0).alias("min_score"),
                (F.max(held) / 100.0).alias("max_score"),
                F.sum("areas").alias("num_countries"),
                F.sum("changed").alias("num_changed"),
            ),
            "report",
            version,
        )

    def publish(self, scores: DataFrame) -> None:
        """Store the first scores (country_code, year, region, score) and their report."""
        none = [F.lit(None).cast("string").alias("old_region"), F.lit(None).cast("double").alias("old_score")]
        self._write(scores.select(*KEY, "region", "score", *none), "scores", 0)
        empty = self.spark.createDataFrame([], COUNTS)
        self._apply(self.spark.read.parquet(f"{self.root}/scores/version=0"), empty, 0, first=True)

    def refresh(self, scores: DataFrame) -> DataFrame:
        """Take over new scores of some area-years (NULL: withdrawn) and return the report.

        Scores equal to the published ones change nothing; if none differs, nothing is written.
        """
        version = self.version()
        asked = scores.select(*KEY, "region", "score").persist()
        old = self.scores(version).join(asked.select(*KEY), KEY, "left_semi")
        old = old.withColumnsRenamed({"region": "old_region", "score": "old_score"})
        changed = asked.join(old, KEY, "left").where(~F.col("score").eqNullSafe(F.col("old_score")))
        if not changed.isEmpty():
            self._write(changed, "scores", version + 1)
            changed = self.spark.read.parquet(f"{self.root}/scores/version={version + 1}")
            groups = changed.select("region", "year").union(changed.where("old_score is not null").select("old_region", "year")).distinct()
            newest = self._groups(version).select("region", "year", "version")
            newest = newest.join(groups, _same_group(newest, groups), "left_semi")
            counts = self._read("counts", COUNTS, version)
            counts = counts.join(newest, _same_group(counts, newest) & (counts["version"] == newest["version"]), "left_semi")
            self._apply(changed, counts, version + 1)
        asked.unpersist()
        return self.report()


def _same_group(one: DataFrame, other: DataFrame) -> Column:
    return one["region"].eqNullSafe(other["region"]) & (one["year"] == other["year"])


def publish_scores(facts: DataFrame, area_records: DataFrame, root: str) -> PublishedScores:
    """Fit and store the scoring model on the stored facts, and publish their scores under it."""
    published, clean = PublishedScores(facts.sparkSession, root), clean_panel(facts)
    save_model(clean, f"{root}/model")
    published.publish(_with_region(score_with_model(clean, f"{root}/model"), area_records))
    return published


def update_published(facts: DataFrame, pages: DataFrame, catalog: DataFrame, area_records: DataFrame, published: PublishedScores) -> DataFrame:
    """Score the area-years that landed pages have values for, under the stored model, and refresh the report."""
    observations = ingest_pages(pages, catalog)
    landed = observations.select(*KEY).distinct()
    merged = merge_new_values(facts.join(landed, KEY, "left_semi"), observations, catalog)
    return published.refresh(_with_region(score_with_model(merged, f"{published.root}/model"), area_records))


def _with_region(scores: DataFrame, area_records: DataFrame) -> DataFrame:
    regions = area_dimension(area_records).select(F.col("code").alias("country_code"), "region")
    return scores.join(regions, "country_code", "left").select(*KEY, "region", "score")
