"""Intermediate tables in the cluster's shared folder, so that a lost executor costs only its own tasks."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from panelscore.session import run_folder

#: Time after which Spark has let go of a finished query.
SETTLING_SECONDS = 0.5


class Workspace:
    """Named Parquet tables of one run, in a fresh folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)

    def store(self, table: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
        """Write ``table`` once and return it as read back, without its lineage.

        ``free_shuffles`` is for tables behind which much data was shuffled. Spark deletes shuffle files when
        the driver's JVM collects what refers to them, which a driver with memory to spare may not do for
        hours. These shuffles are never read again, so collections are asked for right away to give their
        disk space back; the second one finds what Spark still held on to for a moment after the query.
        """
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        if free_shuffles:
            self.spark.sparkContext._jvm.System.gc()
            time.sleep(SETTLING_SECONDS)
            self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(table.schema).parquet(path)
