"""Each query with a SQL statement of its result must agree with DuckDB running that SQL."""

import pytest

from panelscore import jobs
from panelscore.sql import all_sql
from tests.frames import duck_connection, duck_rows, normalised_rows, spark_rows

TABLES = ["panel_facts", "area_records", "indicator_obs", "series_pages", "indicator_catalog", "dashboard_selections"]
CHECKED = sorted(all_sql())


@pytest.mark.parametrize("dataset", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    con = duck_connection(folder, TABLES)
    cols, expected = duck_rows(con, all_sql()[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert normalised_rows(got) == normalised_rows(expected)
