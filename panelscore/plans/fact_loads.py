"""Stored wide facts that grow load by load, each row keeping its id for good.

Every load is a part of the table of its own. New rows are those whose key no earlier load has; they
take the ids after the highest one in use, in the order of their keys. Loading the same rows again
finds nothing new, and a load that was stopped before its end is replaced by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.operators.ids import dense_ids
from panelscore.spec import DEFAULT_SPEC, PanelSpec
from panelscore.streaming.common import path_status


class FactLoads:
    """The stored facts under ``root``; ids start at 1."""

    def __init__(self, spark: SparkSession, root: str, spec: PanelSpec = DEFAULT_SPEC):
        self.spark, self.root, self.spec = spark, root, spec
        types = {spec.entity: T.StringType(), spec.name: T.StringType(), spec.period: T.IntegerType()}
        columns = [T.StructField(name, types.get(name, T.DoubleType())) for name in [*types, *spec.features]]
        self.schema = T.StructType([T.StructField("id", T.LongType()), *columns])

    def _loads(self) -> int:
        """How many loads are whole: Spark leaves ``_SUCCESS`` in a folder when all of it is written."""
        number = 0
        while path_status(self.spark, f"{self.root}/load={number}/_SUCCESS"):
            number += 1
        return number

    def rows(self) -> DataFrame:
        """All facts with their id and the number of their load."""
        paths = [f"{self.root}/load={k}" for k in range(self._loads())]
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def append(self, facts: DataFrame) -> int:
        """Store the rows of ``facts`` (one per key) whose key is new, and return how many there were."""
        stored, keys = self.rows(), self.spec.keys
        highest = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        new = facts.select(*self.schema.fieldNames()[1:]).join(stored.select(*keys), keys, "left_anti")
        numbered = dense_ids(new, keys, start=highest + 1).select(*self.schema.fieldNames())
        count = numbered.count()
        if count:
            numbered.write.mode("overwrite").parquet(f"{self.root}/load={self._loads()}")
        return count
