"""Register the stored tables and the derived star tables as SQL views.

After ``register_views``, reports can be written as plain SQL with ``spark.sql``: the stored
tables by their names, plus ``dim_country``, ``fact_economic`` (clean panel), ``fact_scores`` (the
score fact) and ``most_improved``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from panelscore.operators.movers import top_movers
from panelscore.sources import read_table
from panelscore.sources.tables import TABLE_SCHEMAS


def register_views(spark: SparkSession, tables_dir: str, derived: bool = True) -> list[str]:
    """Create temporary views for every stored table and, optionally, the derived tables."""
    names = []
    for name in TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    if derived:
        from panelscore.plans.flows import stored_clean_panel, stored_area_dimension, stored_score_fact

        stored_area_dimension(spark, tables_dir).createOrReplaceTempView("dim_country")
        stored_clean_panel(spark, tables_dir).createOrReplaceTempView("fact_economic")
        fact = stored_score_fact(spark, tables_dir).fact.persist()
        fact.createOrReplaceTempView("fact_scores")
        top_movers(fact, 10).createOrReplaceTempView("most_improved")
        names += ["dim_country", "fact_economic", "fact_scores", "most_improved"]
    return names
