"""Published scores and their report after refreshes, against full recomputation."""

from datetime import datetime

import pytest
from panelscore.plans.incremental import merge_new_values
from panelscore.sources import read_table
from panelscore.sources.pages import ingest_pages

FIGURES = ["region", "year", "avg_score", "min_score", "max_score", "num_countries"]


def test_a_late_value_is_held_against_its_own_feature(spark, tables_dir):
    catalog = read_table(spark, tables_dir, "indicator_catalog")
    facts = read_table(spark, tables_dir, "panel_facts").limit(0)
    schema = "indicator string, country_code string, country_name string, year int, value double, fetched_at timestamp"

    def landed(feature, value, day):
        return spark.createDataFrame([(feature, "AAA", "A", 2020, value, datetime(2024, 1, day))], schema)

    merged = merge_new_values(facts, landed("life_expectancy", 70.0, 5).union(landed("trade_pct_gdp", 1.0, 2)), catalog)
    merged = merge_new_values(merged, landed("trade_pct_gdp", 2.0, 4), catalog)
    assert [(r.life_expectancy, r.trade_pct_gdp) for r in merged.collect()] == [(70.0, 2.0)]
    merged = merge_new_values(merged, landed("trade_pct_gdp", 3.0, 3), catalog)
    assert [(r.life_expectancy, r.trade_pct_gdp) for r in merged.collect()] == [(70.0, 2.0)]
