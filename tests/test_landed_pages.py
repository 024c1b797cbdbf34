"""Catalogue pages, new values folded into stored facts, and scores under a stored model."""

import datetime
import json

from panelscore import jobs
from panelscore.operators.areas import area_dimension
from panelscore.operators.panel import clean_panel
from panelscore.plans.incremental import fold_in_pages, merge_new_values
from panelscore.plans.saved_model import save_model, score_with_model
from panelscore.plans.warehouse import Warehouse
from panelscore.sources import pages as page_ops
from panelscore.sources import read_table
from panelscore.sources.tables import TABLE_SCHEMAS
from panelscore.spec import FEATURES
from tests.frames import normalised_rows, spark_rows
from tests.worked_panel import SCORES_SIX, panel_facts


def day(n):
    return datetime.datetime(2024, 1, n)


def test_first_page_with_an_area_wins(spark):
    """Made-up responses: a refetched page, a later request, an aggregate and unusable bodies."""
    def body(*records):
        return json.dumps([{"page": 1, "pages": 1}, list(records)])

    def area(code, name, region="N"):
        return {"id": code, "name": name, "region": {"id": region, "value": "North"}, "incomeLevel": {"id": "L", "value": "Low"}}

    rows = [
        (1, 1, 1, day(1), 200, body(area("AAA", "replaced"), area("ZZZ", "only in the replaced copy"))),
        (2, 1, 1, day(2), 200, body(area("AAA", " first "), area("AAA", "second"), area("SUM", "all", "NA"))),
        (2, 1, 1, day(2), 200, body(area("AAA", " first "), area("AAA", "second"), area("SUM", "all", "NA"))),
        (3, 2, 1, day(3), 200, body(area("AAA", "later"), {"id": "BBB", "name": None}, {"name": "no id"}, area("XWO", "World"))),
        (4, 1, 1, day(4), 200, body(area("CCC", "text after the end")) + "<html>"),
        (5, 3, 1, day(4), 502, "<html>"),
        (6, 3, 2, day(4), 200, json.dumps([{"page": 2}, None])),
        (7, 3, 3, day(4), 200, json.dumps([{"message": [{"id": "120"}]}])),
    ]
    pages = spark.createDataFrame(rows, TABLE_SCHEMAS["catalogue_pages"])
    areas = area_dimension(page_ops.catalogue_records(pages), ("fetched_at", "page_id", "position"))
    assert sorted(map(tuple, areas.collect())) == [("AAA", " first ", "North", "Low"), ("BBB", None, None, None)]
    assert sorted(map(tuple, page_ops.catalogue_quarantine(pages).collect())) == [
        (4, "malformed"), (5, "http_status"), (6, "no_records"), (7, "error_message"),
    ]


def test_observations_ignore_bodies_with_text_after_the_end(spark):
    record = {"indicator": {"id": "X"}, "country": {"value": "A"}, "countryiso3code": "AAA", "date": "2020", "value": 1}
    text = json.dumps([{"page": 1}, [record]])
    catalog = spark.createDataFrame([("gdp_growth_pct", "X", "x", 1)], TABLE_SCHEMAS["indicator_catalog"])
    rows = [(1, 1, "X", 1, day(1), 200, text), (2, 1, "X", 1, day(2), 200, text.replace('"value": 1', '"value": 2') + "<html>")]
    observations = page_ops.ingest_pages(spark.createDataFrame(rows, TABLE_SCHEMAS["series_pages"]), catalog)
    assert [r.value for r in observations.collect()] == [1.0]


def test_new_values_replace_older_ones_only(spark):
    growth, life = FEATURES[1], FEATURES[2]

    def fact(code, name, loaded, **values):
        return (code, name, 2020, *[values.get(f) for f in FEATURES], loaded)

    facts = spark.createDataFrame(
        [fact("AAA", None, day(5), **{growth: 1.0, life: float("nan")}), fact("BBB", "B", day(5), **{growth: 3.0})],
        TABLE_SCHEMAS["panel_facts"],
    )
    new = spark.createDataFrame(
        [
            (growth, "AAA", "from growth", 2020, 10.0, day(4)),  # older than the stored value
            (life, "AAA", "from life", 2020, 20.0, day(4)),  # the stored value is missing
            (growth, "BBB", "other", 2020, 30.0, day(6)),
            (life, "CCC", None, 2021, 40.0, day(6)),
        ],
        "indicator string, country_code string, country_name string, year int, value double, fetched_at timestamp",
    )
    catalog = spark.createDataFrame([(growth, "G", "g", 2), (life, "L", "l", 1)], TABLE_SCHEMAS["indicator_catalog"])
    merged = merge_new_values(facts, new, catalog)
    got = {r.country_code: (r.country_name, r.year, r[growth], r[life], r.loaded_at) for r in merged.collect()}
    assert got == {
        "AAA": ("from life", 2020, 1.0, 20.0, day(5)),
        "BBB": ("B", 2020, 30.0, None, day(6)),
        "CCC": (None, 2021, None, 40.0, day(6)),
    }
    again = merge_new_values(merged, new, catalog)
    assert normalised_rows(spark_rows(again)) == normalised_rows(spark_rows(merged))
    undated = merge_new_values(merged.select(*facts.columns), new, catalog).select(*facts.columns)
    assert normalised_rows(spark_rows(undated)) == normalised_rows(spark_rows(merged.select(*facts.columns)))


def test_refolding_the_same_pages_changes_nothing(spark, tables_dir, tmp_path):
    facts, *others = [
        read_table(spark, tables_dir, name) for name in ("panel_facts", "series_pages", "indicator_catalog", "area_records")
    ]
    first = fold_in_pages(spark, facts, *others, f"{tmp_path}/first")
    stored = Warehouse(spark, f"{tmp_path}/first").read("panel_facts")
    second = fold_in_pages(spark, stored, *others, f"{tmp_path}/second")
    columns = ["country_code", "year", *FEATURES, "score"]
    assert normalised_rows(spark_rows(first.select(columns))) == normalised_rows(spark_rows(second.select(columns)))
    assert first.count() == stored.count() > clean_panel(facts).count()


def test_stored_model_repeats_published_scores(spark, tmp_path):
    panel = clean_panel(panel_facts(spark))
    save_model(panel, str(tmp_path))
    got = {(r.country_code, r.year): r.score for r in score_with_model(panel, str(tmp_path)).collect()}
    assert got == SCORES_SIX
    # Twice the highest output per head: the score is not clipped at 100.
    one = panel.where("country_code = 'EEE' AND year = 2022").withColumn("gdp_per_capita_usd", panel["gdp_per_capita_usd"] * 2)
    assert score_with_model(one, str(tmp_path)).first().score > 100


def test_landed_observations_are_scored(spark, tables_dir):
    scores = jobs.saved_model_scores(spark, tables_dir)
    assert scores.columns == ["country_code", "country_name", "year", "score"]
    rows = scores.collect()
    assert rows and all(r.score is not None for r in rows) and len({(r.country_code, r.year) for r in rows}) == len(rows)
