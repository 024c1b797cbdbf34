"""Exact order statistics that never gather a whole column into one buffer or task.

Two cases cover every median and percentile in the product:

* Continuous values (features). The exact median per key is found by bracketing: an approximate
  quantile sketch (mergeable, partially aggregated) brackets the middle ranks, one counting pass
  fixes how many values fall below and inside the bracket, and the bracket narrows by about
  two orders of magnitude per round (a finer sketch costs more to merge than it saves). When a
  bracket holds at most ``direct_limit`` values, or stops shrinking because a few heavily repeated
  values fill it, its distinct values are counted and the middle ranks read off the running sums.
* Two-place scores. A score in 0-100 at two places takes at most 10,001 values, so a count per
  score cent is a small table; ranks, percentiles and medians are read off its running sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions import cents
from panelscore.operators.ids import dense_ids


@dataclass
class _Bracket:
    n: int
    k_lo: int
    k_hi: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    inside: int = 0
    widen: int = 1
    narrowed: bool = True


def _in_bracket(value: str, b: _Bracket):
    cond = F.col(value).isNotNull()
    if b.lo is not None:
        cond = cond & (F.col(value) >= F.lit(b.lo))
    if b.hi is not None:
        cond = cond & (F.col(value) <= F.lit(b.hi))
    return cond


def exact_medians(
    long_df: DataFrame,
    key: str,
    value: str,
    direct_limit: int = 2_000_000,
    accuracy: int = 1_000,
    counts: dict[str, int] | None = None,
) -> dict[str, float | None]:
    """Exact median of ``value`` for each ``key`` (mean of the middle pair for an even count).

    ``long_df`` holds one row per observation; the number of keys must be small (features), since
    brackets are carried as literals. Returns ``{key: median}``, NULL values ignored.
    """
    vals = long_df.select(key, value).where(F.col(value).isNotNull())
    if counts is None:
        counts = {r[0]: int(r[1]) for r in vals.groupBy(key).agg(F.count(F.lit(1))).collect()}
    brackets = {k: _Bracket(n=n, k_lo=(n - 1) // 2, k_hi=n // 2, inside=n) for k, n in counts.items() if n > 0}
    margin = 3.0 / accuracy
    while True:
        wide = [
            k
            for k, b in brackets.items()
            if b.inside > direct_limit and b.narrowed and not (b.lo is not None and b.lo == b.hi)
        ]
        if not wide:
            break
        shares, held = {}, F.lit(False)
        for k in wide:
            b = brackets[k]
            f_lo = max(0.0, (b.k_lo - b.below) / b.inside - margin * b.widen)
            f_hi = min(1.0, (b.k_hi - b.below) / b.inside + margin * b.widen)
            shares[k] = (f_lo, f_hi)
            held = held | ((F.col(key) == F.lit(k)) & _in_bracket(value, b))
        # One sketch per key, each merged in a task of its own; a key then picks its own two shares.
        asked = sorted({f for pair in shares.values() for f in pair})
        sketched = vals.where(held).groupBy(key).agg(F.percentile_approx(value, asked, accuracy).alias("_q")).collect()
        proposals = {r[0]: [r["_q"][asked.index(f)] for f in shares[r[0]]] for r in sketched}
        caggs = []
        for i, k in enumerate(wide):
            lo, hi = proposals[k]
            is_k = F.col(key) == F.lit(k)
            caggs.append(F.count_if(is_k & (F.col(value) < F.lit(lo))).alias(f"b{i}"))
            caggs.append(F.count_if(is_k & (F.col(value) >= F.lit(lo)) & (F.col(value) <= F.lit(hi))).alias(f"i{i}"))
        crow = vals.agg(*caggs).first()
        for i, k in enumerate(wide):
            lo, hi = proposals[k]
            below, inside = int(crow[f"b{i}"]), int(crow[f"i{i}"])
            b = brackets[k]
            # Keep the narrower bracket only if it provably holds both middle ranks.
            if below <= b.k_lo and b.k_hi < below + inside:
                b.narrowed = inside < b.inside
                b.lo, b.hi, b.below, b.inside = float(lo), float(hi), below, inside
            else:
                b.widen *= 4
    result: dict[str, float | None] = {k: None for k in counts}
    whole, pending = [], {}
    for k, b in brackets.items():
        if b.lo is not None and b.lo == b.hi:
            result[k] = b.lo
        elif b.lo is None and b.hi is None:
            whole.append(k)
        else:
            pending[k] = b
    if whole:
        # At most direct_limit values per key: Spark's exact median buffers them per key.
        for r in vals.where(F.col(key).isin(whole)).groupBy(key).agg(F.median(value)).collect():
            result[r[0]] = float(r[1])
    if pending:
        cond = None
        rank_offset = F.lit(0).cast("long")
        for k, b in pending.items():
            c = (F.col(key) == F.lit(k)) & _in_bracket(value, b)
            cond = c if cond is None else cond | c
            rank_offset = F.when(F.col(key) == F.lit(k), F.lit(b.below)).otherwise(rank_offset)
        counted = vals.where(cond).groupBy(key, value).agg(F.count(F.lit(1)).alias("_times"))
        order = Window.partitionBy(key).orderBy(value)
        counted = counted.withColumn("_end", F.sum("_times").over(order) + rank_offset)
        holds = [
            F.min(F.when((F.col(key) == F.lit(k)) & (F.col("_end") > F.lit(rank)), F.col(value))).alias(f"m{i}_{j}")
            for i, (k, b) in enumerate(pending.items())
            for j, rank in enumerate((b.k_lo, b.k_hi))
        ]
        middle = counted.agg(*holds).first()
        for i, k in enumerate(pending):
            result[k] = (float(middle[f"m{i}_0"]) + float(middle[f"m{i}_1"])) / 2
    return result


def score_cents_histogram(df: DataFrame, score: str = "score", groups: list[str] | None = None) -> DataFrame:
    """Count of rows per score cent (and group); at most 10,001 rows per group."""
    groups = groups or []
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(*groups, cents(score).alias("_c"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def score_percentiles(hist: DataFrame, fractions: dict[str, float], groups: list[str] | None = None, per_unit: float = 100.0) -> DataFrame:
    """Continuous (interpolated) percentiles of scores from a cents histogram.

    For fraction p over n scores, position h = p * (n - 1); the result interpolates between the
    scores at 0-based ranks floor(h) and ceil(h), as the standard continuous percentile does.
    Results are cents divided by ``per_unit``: 100 for score units, 1 for cents.
    The output also carries the count ``n`` and the extreme cents ``min_c`` and ``max_c``.
    """
    groups = groups or []
    order = Window.partitionBy(*groups).orderBy("_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    runs = hist.withColumn("_cum", F.sum("_cnt").over(order)).withColumn("_n", F.sum("_cnt").over(whole))
    aggs = [F.first("_n").alias("n"), F.min("_c").alias("min_c"), F.max("_c").alias("max_c")]
    parts = {}
    for name, p in fractions.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        k_lo, k_hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > k_lo, F.col("_c"))).alias(f"_lo_{name}"),
            F.min(F.when(F.col("_cum") > k_hi, F.col("_c"))).alias(f"_hi_{name}"),
            F.first(pos - k_lo).alias(f"_fr_{name}"),
        ]
        parts[name] = (f"_lo_{name}", f"_hi_{name}", f"_fr_{name}")
    agg = runs.groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups] + [F.col("n"), F.col("min_c"), F.col("max_c")]
    for name, (lo, hi, fr) in parts.items():
        c_lo, c_hi = F.col(lo).cast("double"), F.col(hi).cast("double")
        cols.append(((c_lo + F.col(fr) * (c_hi - c_lo)) / F.lit(per_unit)).alias(name))
    return agg.select(*cols)


def group_quantiles(values: DataFrame, groups: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """(*groups, n_values, *quantiles) of every group: exact quantiles, interpolated between neighbours.

    All values are sorted once by group and value over all partitions, so that a quantile is the value at
    a known place of that order. Only these places are looked up; no group is held in one task, however
    many values it has. NULL values are left out; a NULL in a group column is a group like any other.
    """
    ranked = dense_ids(values.where(F.col(value).isNotNull()).select(*groups, value), [*groups, value], "place", start=0)
    sizes = ranked.groupBy(*groups).agg(F.min("place").alias("first"), F.count("*").alias("n_values"))
    wanted = []
    for name, share in quantiles.items():
        at = F.lit(share) * (F.col("n_values") - 1)
        low = F.floor(at)
        wanted += [
            F.struct(F.lit(name).alias("name"), (F.col("first") + low).alias("place"), (low + 1 - at).alias("weight")),
            F.struct(F.lit(name).alias("name"), (F.col("first") + F.ceil(at)).alias("place"), (at - low).alias("weight")),
        ]
    places = sizes.select(*groups, "n_values", F.explode(F.array(*wanted)).alias("w")).select(*groups, "n_values", "w.*")
    found = places.where("weight > 0").join(ranked.select("place", value), "place")
    parts = [F.sum(F.when(F.col("name") == name, F.col("weight") * F.col(value))).alias(name) for name in quantiles]
    return found.groupBy(*groups, "n_values").agg(*parts)
