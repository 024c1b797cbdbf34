"""Scalar column expressions: rounding, NaN handling and label lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Scale, round half to even, unscale: 0.125 -> 0.12 and 8.345 -> 8.35 at two places.

    Spark's ``round`` rounds halves up and ``bround`` works on the decimal form; scaling then
    ``rint`` matches the usual array-library behaviour on binary doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Round halves away from zero on the decimal form, as spreadsheet and BI measures do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so missing values have one representation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def cents(col: Column | str) -> Column:
    """A two-place score as an exact integer number of hundredths."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(100.0)).cast("long")


def label_lookup(col: Column | str, labels: Sequence[str]) -> Column:
    """Map ids 0..n-1 to labels; unknown ids give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for i, label in enumerate(labels):
        pairs += [F.lit(i), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), c)


def sort_bounded(df, *cols):
    """Sort a result whose row count is bounded by construction (years, segments, bins, pairs).

    One partition holds it, so the sort needs no range-partitioning pass over the data; the
    aggregation feeding it has already reduced the rows to the bounded groups.
    """
    return df.coalesce(1).orderBy(*cols)
