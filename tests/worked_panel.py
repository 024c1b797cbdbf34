"""A small panel with hand-checked results: six areas plus a world aggregate over 2020-2022."""

from __future__ import annotations

import datetime

from panelscore.sources.tables import TABLE_SCHEMAS

LOADED = datetime.datetime(2024, 1, 1)

# code, year, gdp, growth, life, school, corruption, trade (None = missing)
ROWS = [
    ("AAA", 2020, 500, 1, 55, 60, -1.5, 30),
    ("AAA", 2021, None, 2, 56, None, -1.4, 32),
    ("AAA", 2022, 700, 6, 58, 70, -1.0, 40),
    ("BBB", 2020, 4000, 3, 66, None, -0.5, 50),
    ("BBB", 2022, 5000, 5, 70, None, 0, 60),
    ("CCC", 2020, 15000, -4, 74, 90, 0.2, 80),
    ("CCC", 2022, 18000, 4, 76, 94, 0.4, 90),
    ("DDD", 2020, 40000, 2, 80, 97, 1.2, 100),
    ("DDD", 2022, 42000, 1, 81, 98, 1.3, 95),
    ("EEE", 2020, 80000, 0, 83, 99, 2.0, 150),
    ("EEE", 2021, None, None, None, None, None, None),
    ("EEE", 2022, 90000, 2, 84, 100, 2.1, 160),
    ("FFF", 2020, 2000, -2, 60, 75, -0.8, 45),
    ("FFF", 2021, None, None, None, None, -0.7, None),
    ("WLD", 2022, 12000, 3, 72, 89, None, 57),
]

# Expected two-place scores with six features, per (code, year).
SCORES_SIX = {
    ("AAA", 2020): 3.48,
    ("AAA", 2021): 8.03,
    ("AAA", 2022): 17.63,
    ("BBB", 2020): 34.83,
    ("BBB", 2022): 42.98,
    ("CCC", 2020): 45.52,
    ("CCC", 2022): 57.34,
    ("DDD", 2020): 69.99,
    ("DDD", 2022): 70.68,
    ("EEE", 2020): 90.71,
    ("EEE", 2022): 97.22,
    ("FFF", 2020): 17.74,
    ("FFF", 2021): 18.23,
    ("WLD", 2022): 43.79,
}

WEIGHTS_SIX = [0.187470, 0.069619, 0.200364, 0.190353, 0.174523, 0.177671]
WEIGHTS_FIVE = [0.223867, 0.103014, 0.233896, 0.229422, 0.209801]


def _f(v):
    return None if v is None else float(v)


def panel_facts(spark):
    rows = [(c, c, y, *[_f(v) for v in vals], LOADED) for c, y, *vals in ROWS]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["panel_facts"])


def area_records(spark):
    """Every code except the world aggregate is catalogued."""
    regions = {"AAA": "North", "BBB": "North", "CCC": "South", "DDD": "South", "EEE": "West", "FFF": "West"}
    rows = [(c, c, (c[:2], r), ("LIC", "Low income"), LOADED) for c, r in regions.items()]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["area_records"])
