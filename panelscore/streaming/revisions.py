"""The current observation table, kept while the observation log is read as a stream.

A streaming aggregation holds, per (indicator, area, year), the maximum of (fetch time, fetch id)
with its name and value; a late, older revision cannot raise that maximum, and repeats change
nothing. Each micro-batch's changed keys are appended to a change log (one partition per batch
id, replaced if the batch is replayed), and the current table is the per-key maximum over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.operators.revisions import OBS_KEYS, valid_observations
from panelscore.sources.tables import TABLE_SCHEMAS
from panelscore.streaming.common import landed_files, run_to_end, use_rocksdb_state, write_batch


def start_revision_log(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start (or resume, from ``out_root``/checkpoint) the revision log stream."""
    use_rocksdb_state(spark)
    obs = landed_files(spark, source_dir, TABLE_SCHEMAS["indicator_obs"], pattern, max_files)
    best = valid_observations(obs).groupBy(*OBS_KEYS).agg(
        F.max(F.struct("fetched_at", "fetch_id", "country_name", "value")).alias("_r")
    )
    changes = f"{out_root}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), changes)

    writer = best.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{out_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def revision_log_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The current value of every key, compacted from the change log."""
    from pyspark.errors import AnalysisException

    try:
        log = spark.read.parquet(f"{out_root}/changes")
    except AnalysisException:
        return spark.createDataFrame(
            [], "indicator string, country_code string, country_name string, year int, value double, fetched_at timestamp"
        )
    best = log.groupBy(*OBS_KEYS).agg(F.max("_r").alias("_r"))
    return best.select(
        "indicator",
        "country_code",
        F.col("_r.country_name").alias("country_name"),
        "year",
        F.col("_r.value").alias("value"),
        F.col("_r.fetched_at").alias("fetched_at"),
    )


def run_revision_log(spark: SparkSession, source_dir: str, out_root: str, pattern: str = "*.parquet", max_files=None) -> DataFrame:
    run_to_end(start_revision_log(spark, source_dir, out_root, pattern, max_files))
    return revision_log_table(spark, out_root)
