"""Facts stored load by load keep their ids."""

from panelscore.plans.fact_loads import FactLoads
from panelscore.session import run_folder
from panelscore.spec import FEATURES


def _facts(spark, keys, value):
    schema = "country_code string, country_name string, year int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame([(code, f"Area {code}", year, value, *[None] * 5) for code, year in keys], schema)


def test_ids_survive_appends(spark):
    loads = FactLoads(spark, run_folder(spark, "facts"))
    assert loads.append(_facts(spark, [("B", 2020), ("A", 2021), ("A", 2020)], 1.0)) == 3
    new = _facts(spark, [("a", 2020), ("C", 2019), ("A", 2020), ("A", 2022)], 2.0)
    assert loads.append(new) == 3
    assert loads.append(new) == 0
    assert loads.append(new.limit(0)) == 0
    rows = sorted((r.id, r.country_code, r.year, r.gdp_per_capita_usd, r.load) for r in loads.rows().collect())
    assert rows == [
        (1, "A", 2020, 1.0, 0), (2, "A", 2021, 1.0, 0), (3, "B", 2020, 1.0, 0),
        (4, "A", 2022, 2.0, 1), (5, "C", 2019, 2.0, 1), (6, "a", 2020, 2.0, 1),
    ]


def test_a_stopped_load_is_replaced(spark):
    root = run_folder(spark, "facts")
    loads = FactLoads(spark, root)
    loads.append(_facts(spark, [("A", 2020)], 1.0))
    half = _facts(spark, [("X", 2020)], 9.0).selectExpr("2L as id", "*")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/load=1")
    assert loads.append(_facts(spark, [("B", 2020)], 1.0)) == 1
    assert sorted((r.id, r.country_code) for r in loads.rows().collect()) == [(1, "A"), (2, "B")]
