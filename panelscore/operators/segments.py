"""Five ordered segments of the latest year: K-Means on features plus score, then renumbering.

The latest year holds one row per area, so each fit reads a persisted frame of that size. One pass
condenses all points into weighted cells, a bounded number of them. MLlib K-Means seeds the restarts
from these cells, and each restart first comes to rest on them. All of them then move together over
the points themselves until each is a fixed point. Such late steps move only points near a border
between clusters, so these few are iterated apart and a few passes do. The quantile-seeded variant
replaces random seeding with rows at fixed sort positions, so its result is reproducible.
"""

from __future__ import annotations

import heapq
import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions import cents, label_lookup
from panelscore.operators.ids import dense_ids
from panelscore.spec import KMEANS_K, KMEANS_SEED, KMEANS_STARTS, SEGMENT_NAMES, PanelSpec, DEFAULT_SPEC


def latest_points(scored: DataFrame, point_cols: list[str], latest_year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-year rows as clustering points: entity plus the point coordinates."""
    return scored.where(F.col(spec.period) == F.lit(latest_year)).select(spec.entity, *point_cols)


def nearest_center(point_cols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance, ties to the lower index.

    The centres travel as one array value and the squared distances are summed dimension by
    dimension with higher-order functions, so successive Lloyd steps reuse the same generated
    code instead of compiling new code for every set of centres.
    """
    point = F.array(*[F.col(c).cast("double") for c in point_cols])
    centres = F.lit([[float(v) for v in c] for c in centers])
    dists = F.transform(
        centres,
        lambda c: F.aggregate(F.zip_with(point, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v),
    )
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _cluster_means(points: DataFrame, point_cols: list[str], centers: list[list[float]]):
    """Assign points to their nearest centre and return each cluster's mean and size.

    One global aggregate of per-cluster conditional sums: a single pass and a k x d result,
    with no shuffle by cluster; an empty cluster keeps its centre.
    """
    k = len(centers)
    assigned = points.select(*point_cols, nearest_center(point_cols, centers).alias("_cl"))
    aggs = []
    for i in range(k):
        member = F.col("_cl") == F.lit(i)
        aggs.append(F.count_if(member).alias(f"_n{i}"))
        aggs += [F.sum(F.when(member, F.col(c))).alias(f"_s{i}_{j}") for j, c in enumerate(point_cols)]
    row = assigned.agg(*aggs).first()
    means = [list(c) for c in centers]
    sizes = [int(row[f"_n{i}"]) for i in range(k)]
    for i in range(k):
        if sizes[i]:
            means[i] = [float(row[f"_s{i}_{j}"]) / sizes[i] for j in range(len(point_cols))]
    return means, sizes


def lloyd(points: DataFrame, point_cols: list[str], centers: list[list[float]], steps: int):
    """Run ``steps`` assign-and-move steps; an empty cluster keeps its centre.

    Returns the centres that the last (step ``steps``) assignment is made with, so assigning
    points to them gives the final labels.
    """
    current = centers
    for _ in range(steps - 1):
        moved, _ = _cluster_means(points, point_cols, current)
        if moved == current:
            break
        current = moved
    return current


# Cells that stand for all points while the starts are seeded and come near their fixed points.
CELLS = 20_000


def _split(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Cut points into at most ``most`` cells; no more points than that stay single, in their order.

    The cell with the most points times its squared width is cut next, at the mean of its widest
    coordinate, so far-off points soon get cells of their own.
    """
    if len(points) <= most:
        return list(points[:, None])
    order = itertools.count()

    def ranked(cell: np.ndarray):
        width = np.ptp(cell, axis=0)
        return -len(cell) * width.max() ** 2, next(order), width.argmax(), cell

    cells = [ranked(points)]
    while len(cells) < most and cells[0][0] < 0:
        *_, widest, cell = cells[0]
        values = cell[:, widest]
        # Rounding may put the mean of nearly equal values outside them; both sides must get a point.
        upper = values > np.clip(values.mean(), values.min(), np.nextafter(values.max(), -np.inf))
        heapq.heapreplace(cells, ranked(cell[upper]))
        heapq.heappush(cells, ranked(cell[~upper]))
    return [cell for *_, cell in cells]


def weighted_cells(points: DataFrame, n: int, point_cols: list[str], most: int = CELLS) -> DataFrame:
    """All ``n`` points in about ``most`` cells: the number of points of each (``n``) and their mean."""

    def condense(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        cells = _split(np.column_stack([c.to_numpy() for c in rows.columns]), math.ceil(most * len(rows) / n))
        means = np.array([cell.mean(axis=0) for cell in cells])
        yield pa.RecordBatch.from_pydict({"n": [len(cell) for cell in cells]} | dict(zip(point_cols, means.T)))

    values = points.select(*[F.col(c).cast("double") for c in point_cols])
    return values.mapInArrow(condense, "n long, " + ", ".join(f"`{c}` double" for c in point_cols))


# Most points near a border that one pass hands over for each start, and their largest share of all points.
BORDER_POINTS = 20_000
BORDER_SHARE = 1 / 16
# Steps between two passes; centres that still move then go on after the next pass.
MOST_STEPS = 10_000


def _condensed(points: DataFrame, point_cols: list[str], starts: dict[int, tuple[np.ndarray, float]], border_share: float) -> pa.Table:
    """One pass over the points for all ``starts``, each given as its centres and their last move.

    Every partition sums up its points per start and cluster, except those nearest to a border, which
    come as they are (cluster -1). ``reach`` tells how far centres may move before a summed point could
    change sides. Where that is less than the last move, all points are summed and the reach is 0.
    """
    names = [f"p{j}" for j in range(len(point_cols))]

    def condense(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        columns = [c.to_numpy() for c in rows.columns]
        held, at = int(len(rows) * border_share), np.arange(len(rows))
        for start, (centres, last_move) in starts.items():
            d = np.stack([sum((v - x) ** 2 for v, x in zip(columns, centre)) for centre in centres])
            nearest = d.argmin(axis=0)
            cost = d[nearest, at]
            d[nearest, at] = np.inf
            reach = (np.sqrt(d.min(axis=0)) - np.sqrt(cost)) / 2
            limit = np.partition(reach, held)[held]
            border = reach < limit
            if limit <= last_move:
                border[:], limit = False, 0.0
            # Border points go to one more cluster, whose sums are then replaced by the points.
            k, free = len(centres), np.flatnonzero(border)
            nearest[free] = k

            def summed(values=None):
                return np.bincount(nearest, values, k + 1)[:k]

            out = {
                "start": np.full(k + len(free), start),
                "cluster": np.concatenate([np.arange(k), np.full(len(free), -1)]),
                "n": np.concatenate([summed(), np.ones(len(free), int)]),
                "cost": np.concatenate([summed(cost), cost[free]]),
                "reach": np.full(k + len(free), limit),
            }
            yield pa.RecordBatch.from_pydict(out | {c: np.concatenate([summed(v), v[free]]) for c, v in zip(names, columns)})

    values = points.select(*[F.col(c).cast("double") for c in point_cols])
    schema = "start long, cluster long, n long, cost double, reach double, " + ", ".join(f"{c} double" for c in names)
    return values.mapInArrow(condense, schema).toArrow()


def _moved_within_reach(centres: np.ndarray, rows: pa.Table, still: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """Steps from ``centres`` on the condensed ``rows`` of one start, while they equal steps over all points.

    Rows of cluster -1 are assigned anew in each step; the others stay where they are.

    Returns the new centres, the cluster sizes, and whether already the first step moved nothing.
    """
    cluster, n = rows["cluster"].to_numpy(), rows["n"].to_numpy()
    columns, reach, k = [c.to_numpy() for c in rows.columns[5:]], rows["reach"].to_numpy().min(), len(centres)
    settled = cluster >= 0
    settled_n = np.bincount(cluster[settled], n[settled], k)
    settled_sums = np.stack([np.bincount(cluster[settled], v[settled], k) for v in columns], axis=1)
    border, weight = [v[~settled] for v in columns], n[~settled]
    weighted = [v * weight for v in border]
    current, first = centres, True
    for _ in range(MOST_STEPS):
        nearest = np.stack([sum((v - x) ** 2 for v, x in zip(border, centre)) for centre in current]).argmin(axis=0)
        sizes = settled_n + np.bincount(nearest, weight, k)
        sums = settled_sums + np.stack([np.bincount(nearest, v, k) for v in weighted], axis=1)
        moved = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], current)
        if np.abs(moved - current).max() <= still:
            return moved, sizes, first
        current, first = moved, False
        if np.linalg.norm(current - centres, axis=1).max() >= reach:
            break
    return current, sizes, False


def _still(centres: np.ndarray) -> float:
    """A move of centres up to this is rounding."""
    return 1e-12 * max(np.abs(centres).max(), 1.0)


def fixed_points(points: DataFrame, n: int, point_cols: list[str], starts: list[list[list[float]]], max_passes: int = 1000):
    """Move the centres of every start to their members' means until they stay; an error if they never do.

    An empty cluster keeps its centre. Returns (cost, centres, cluster sizes) per start, the cost being
    the sum of squared distances to the nearest centre.
    """
    moving = {i: (np.array(c, dtype=float), 0.0) for i, c in enumerate(starts)}
    done = {}
    for _ in range(max_passes):
        rows = _condensed(points, point_cols, moving, min(BORDER_SHARE, BORDER_POINTS / n))
        for i, (centres, _) in list(moving.items()):
            own = rows.filter(pc.equal(rows["start"], i))
            moved, sizes, stayed = _moved_within_reach(centres, own, _still(centres))
            if stayed:
                done[i] = (float(own["cost"].to_numpy().sum()), moved.tolist(), [int(size) for size in sizes])
                del moving[i]
            else:
                moving[i] = (moved, float(np.linalg.norm(moved - centres, axis=1).max()))
        if not moving:
            return [done[i] for i in range(len(starts))]
    raise RuntimeError(f"K-Means centres still move after {max_passes} passes")


# Clustering points per partition: a partition of 500k points of a few doubles is tens of MB, while
# under 20k points a task costs more to start than to run.
POINTS_PER_PARTITION = 500_000
LEAST_POINTS_PER_PARTITION = 20_000


def prepare_points(points: DataFrame, point_cols: list[str], k: int, persist: bool = True) -> tuple[DataFrame, int]:
    """Check there are at least k distinct points and lay them out for iterative fitting.

    Iterative fits run one job per step over the points, so these are dealt over all cores as far
    as their number is worth it (a small shuffle of the latest-year rows only) and persisted.
    """
    row = points.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(*point_cols).alias("d")).first()
    if row["d"] < k:
        raise ValueError(f"K-Means with k={k} needs at least {k} distinct latest-year points, got {row['d']}")
    cores = points.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(row["n"] / POINTS_PER_PARTITION), min(cores, math.ceil(row["n"] / LEAST_POINTS_PER_PARTITION)))
    laid_out = points.repartition(parts)
    if parts == 1:
        # Marks the layout as a single partition, so per-step aggregates need no exchange.
        laid_out = laid_out.coalesce(1)
    if persist:
        laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    return laid_out, int(row["n"])


def kmeans_labels(
    points: DataFrame,
    point_cols: list[str],
    spec: PanelSpec = DEFAULT_SPEC,
    k: int = KMEANS_K,
    seed: int = KMEANS_SEED,
    starts: int = KMEANS_STARTS,
) -> DataFrame:
    """Best of ``starts`` K-Means fits by within-cluster sum of squares: (entity, cluster)."""
    from py4j.protocol import Py4JJavaError
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data, n = prepare_points(points.select(spec.entity, *point_cols), point_cols, k)
    cells = weighted_cells(data, n, point_cols).repartition(1).persist(StorageLevel.MEMORY_AND_DISK)
    summary = cells.toArrow()
    size = len(summary)
    free = {"start": np.zeros(size), "cluster": np.full(size, -1), "n": summary["n"], "cost": np.zeros(size), "reach": np.full(size, np.inf)}
    free = pa.table(free | {c: summary[c] for c in point_cols})
    vectors = VectorAssembler(inputCols=point_cols, outputCol="_features").transform(cells).select("_features", "n")

    def seeded(i: int):
        # k-means|| seeding (the scalable form of k-means++) needs far fewer steps afterwards than
        # random seeding; each start differs only by its seed.
        km = KMeans(k=k, seed=seed + i, maxIter=1, initMode="k-means||", featuresCol="_features", predictionCol="_raw", weightCol="n")
        try:
            centres = np.array([list(map(float, c)) for c in km.fit(vectors).clusterCenters()])
        except Py4JJavaError as failure:
            # MLlib runs over its centres when seeding finds fewer than k; any other failure is real.
            if "ArrayIndexOutOfBoundsException" not in str(failure):
                raise
            return ()
        # In a fixed order, so that starts which came to rest at the same place are seen to be equal.
        return tuple(sorted(map(tuple, _moved_within_reach(centres, free, _still(centres))[0].tolist())))

    # The seedings are independent Spark jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=starts) as pool:
        seeds = [list(map(list, centres)) for centres in dict.fromkeys(pool.map(seeded, range(starts))) if len(centres) == k]
    cells.unpersist()
    full = [fit for fit in fixed_points(data, n, point_cols, seeds) if min(fit[2]) > 0] if seeds else []
    if not full:
        # Every random start collapsed (few distinct points): start from fixed quantile rows.
        full = fixed_points(data, n, point_cols, [_quantile_centres(data, point_cols, [point_cols[0], spec.entity], k, n)])
        if min(full[0][2]) == 0:
            raise ValueError(f"no K-Means start produced {k} non-empty clusters")
    _, centers, _ = min(full, key=lambda fit: fit[0])
    return data.select(spec.entity, nearest_center(point_cols, centers).alias("cluster"))


def _quantile_centres(data: DataFrame, point_cols: list[str], order_cols: list[str], k: int, n: int | None = None):
    """Points at 0-based positions floor(q * (n - 1)), q = 1/(2k), 3/(2k), ..., in sort order."""
    n = data.count() if n is None else n
    positions = [int((2 * i + 1) / (2 * k) * (n - 1)) for i in range(k)]
    numbered = dense_ids(data, order_cols, id_col="_pos", start=0)
    picked = {r["_pos"]: [float(r[c]) for c in point_cols] for r in numbered.where(F.col("_pos").isin(positions)).collect()}
    return [picked[p] for p in positions]


def quantile_kmeans_labels(
    points: DataFrame,
    point_cols: list[str],
    order_cols: list[str],
    spec: PanelSpec = DEFAULT_SPEC,
    k: int = KMEANS_K,
    steps: int = 20,
) -> DataFrame:
    """Deterministic K-Means: centres start at rows at fixed quantile positions of a sort.

    Rows are sorted by ``order_cols``; centre i starts at the 0-based position
    floor(q_i * (n - 1)) for q = 0.1, 0.3, ..., 0.9 (k = 5). Then ``steps`` Lloyd steps with ties
    to the lower id, an empty cluster keeping its centre.
    """
    data, n = prepare_points(points, point_cols, k)
    centers = _quantile_centres(data, point_cols, order_cols, k, n)
    final = lloyd(data, point_cols, centers, steps)
    return data.select(spec.entity, nearest_center(point_cols, final).alias("cluster"))


def order_segments(labels: DataFrame, latest_scores: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Renumber clusters 0..k-1 by ascending mean score and name them.

    Means are compared exactly as integer-cent sums over counts; equal means go to the cluster
    holding the smaller code first. Only k summary rows reach the driver.
    """
    joined = labels.join(latest_scores.select(spec.entity, "score"), spec.entity)
    stats = (
        joined.groupBy("cluster")
        .agg(F.sum(cents("score")).alias("_c"), F.count(F.lit(1)).alias("_n"), F.min(spec.entity).alias("_first"))
        .collect()
    )
    ranked = sorted(stats, key=lambda r: (Fraction(int(r["_c"]), int(r["_n"])), r["_first"]))
    remap = {}
    for new_id, r in enumerate(ranked):
        remap[int(r["cluster"])] = new_id
    pairs = []
    for old, new in remap.items():
        pairs += [F.lit(old), F.lit(new)]
    cluster_id = F.try_element_at(F.create_map(*pairs), F.col("cluster")).cast("int")
    return labels.select(spec.entity, cluster_id.alias("cluster_id")).withColumn(
        "cluster_name", label_lookup("cluster_id", SEGMENT_NAMES)
    )


def propagate_segments(scored: DataFrame, ordered: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every year of an area carries its latest-year segment; NULL without a latest-year row."""
    return scored.join(ordered.select(spec.entity, "cluster_id", "cluster_name"), spec.entity, "left")
