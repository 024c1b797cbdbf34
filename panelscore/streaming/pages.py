"""Indicator page ingest run continuously over pages as they land.

State lives in two Parquet tables partitioned by request and block of 64 pages: ``copies`` (the
counting copy of each request page) and ``records`` (the valid records of those copies). Each
micro-batch finds the pages for which it brings a newer usable copy than the stored one, and
rewrites only the partitions it touches (dynamic partition overwrite), so even a request with a
very large share of all pages is rewritten one block at a time. Records of a replaced copy leave
with it, so a newer copy retracts keys the older one had. A copy arriving after a newer one
changes nothing, and a replayed batch finds nothing newer, so reruns never double count. The
output is the per-key winner over the stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.sources import pages as page_ops
from panelscore.sources.tables import TABLE_SCHEMAS
from panelscore.streaming.common import landed_files, path_status, run_to_end, write_batch

COPY_COLS = ["request_id", "page", "page_id", "fetched_at"]
PAGES_PER_BLOCK = 64
PARTS = ["request_id", "page_block"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_status(spark, path) else None


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this batch created (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _block(df: DataFrame) -> DataFrame:
    return df.withColumn("page_block", F.floor(F.col("page") / F.lit(PAGES_PER_BLOCK)).cast("int"))


def _overwrite_blocks(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(path)


def apply_page_batch(spark: SparkSession, batch: DataFrame, catalog: DataFrame, out_root: str, batch_id: int) -> None:
    """Upsert one micro-batch of landed pages into the stored page state."""
    batch = batch.persist()
    quarantined = page_ops.page_quarantine(batch).withColumn("batch_id", F.lit(batch_id))
    write_batch(quarantined, f"{out_root}/quarantine")

    counting = _block(page_ops.counting_copies(batch))
    stored = _read_or_none(spark, f"{out_root}/copies")
    if stored is not None:
        prior = stored.select("request_id", "page", F.struct("fetched_at", "page_id").alias("_old"))
        counting = counting.join(prior, ["request_id", "page"], "left").where(
            F.col("_old").isNull() | (F.struct("fetched_at", "page_id") > F.col("_old"))
        ).drop("_old")
    newer = counting.persist()
    touched = newer.select(*PARTS).distinct().persist()
    if touched.isEmpty():
        for held in (touched, newer, batch):
            held.unpersist()
        return

    new_records = page_ops.page_records(newer, catalog, (*COPY_COLS, "page_block"))
    copies = newer.drop("records")
    records = new_records
    if stored is not None:
        replaced = newer.select("request_id", "page")
        kept_copies = stored.join(touched, PARTS, "left_semi").join(replaced, ["request_id", "page"], "left_anti")
        copies = kept_copies.select(*COPY_COLS, "page_block").unionByName(newer.select(*COPY_COLS, "page_block"))
        old_records = _read_or_none(spark, f"{out_root}/records")
        if old_records is not None:
            kept = old_records.join(touched, PARTS, "left_semi").join(replaced, ["request_id", "page"], "left_anti")
            records = kept.unionByName(new_records.select(*kept.columns))
    # Stage the merged partitions first: the state is read while it is rewritten.
    stage = f"{out_root}/staging/batch_id={batch_id}"
    copies.write.mode("overwrite").parquet(f"{stage}/copies")
    records.write.mode("overwrite").parquet(f"{stage}/records")
    # Copies go last: a batch counts as applied once they are there, and a replay redoes the rest.
    _overwrite_blocks(spark.read.parquet(f"{stage}/records"), f"{out_root}/records")
    _overwrite_blocks(spark.read.parquet(f"{stage}/copies"), f"{out_root}/copies")
    _remove_own_folder(spark, stage)
    touched.unpersist()
    newer.unpersist()
    batch.unpersist()


def start_page_ingest(
    spark: SparkSession,
    source_dir: str,
    catalog: DataFrame,
    out_root: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
):
    pages = landed_files(spark, source_dir, TABLE_SCHEMAS["series_pages"], pattern, max_files)
    catalog = catalog.select("api_code", "indicator").persist()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        apply_page_batch(spark, batch, catalog, out_root, batch_id)

    writer = pages.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def page_ingest_table(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per (indicator, area, year) from the stored counting copies.

    A block whose newer copies hold no valid record has nothing to write, so its old records stay in
    the folder; they are left out here, as their copies no longer count.
    """
    records = _read_or_none(spark, f"{out_root}/records")
    if records is None:
        return spark.createDataFrame([], "indicator string, country_code string, country_name string, year int, value double")
    counting = spark.read.parquet(f"{out_root}/copies").select("request_id", "page", "page_id")
    return page_ops.latest_records(records.join(counting, counting.columns, "left_semi")).drop("fetched_at")


def run_page_ingest(
    spark: SparkSession, source_dir: str, catalog: DataFrame, out_root: str, pattern: str = "*.parquet", max_files=None
) -> DataFrame:
    run_to_end(start_page_ingest(spark, source_dir, catalog, out_root, pattern, max_files))
    return page_ingest_table(spark, out_root)
