"""Nearest vectors by inner product through a forest of sorted hash strings.

Each tree gives every vector a long string of bits, the signs of its projections on random
directions, and keeps the strings sorted. A query descends each tree to the strings that share its
longest prefix; then all trees ascend together, one bit at a time, until their ranges hold enough
candidates, which are scored exactly. Vectors are searched in blocks of bounded size, so neither
the index nor the queries need fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.stored import Workspace

BITS = 32


class HashForest:
    """Sorted hash strings of some vectors (one row each) for a number of trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.directions = rng.normal(size=(trees, vectors.shape[1], BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1)
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1]
        return np.stack([((vectors @ tree) > 0) @ weights for tree in self.directions])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Rows whose strings share the longest prefixes with each query's, ``wanted`` over all trees or more."""
        strings = self._strings(queries)
        low = np.zeros(strings.shape, dtype=np.int64)
        high, open_ = low.copy(), np.arange(len(queries))
        for shift in np.arange(BITS + 1, dtype=np.uint64):
            for tree, own in enumerate(self.strings):
                prefixes, prefix = own >> shift, strings[tree, open_] >> shift
                low[tree, open_] = np.searchsorted(prefixes, prefix, side="left")
                high[tree, open_] = np.searchsorted(prefixes, prefix, side="right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        found = []
        for query in range(len(queries)):
            near = np.zeros(len(self.vectors), dtype=bool)
            for tree, order in enumerate(self.order):
                near[order[low[tree, query] : high[tree, query]]] = True
            found.append(np.flatnonzero(near))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _searcher(nearest: int, trees: int, share: float, seed: int):
    schema = pa.schema([("query", pa.int64()), ("found", pa.int64()), ("score", pa.float64())])

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return schema.empty_table()
        vectors, asked = _matrix(rows["vector"]), _matrix(queries["vector"])
        names, own = rows["class"].to_numpy(), queries["class"].to_numpy()
        forest = HashForest(vectors, trees, seed)
        wanted = max(nearest * trees, int(share * len(vectors)))
        out = []
        for k, near in enumerate(forest.candidates(asked, wanted)):
            scores = vectors[near] @ asked[k]
            if len(near) > nearest:
                least = np.partition(scores, len(near) - nearest)[len(near) - nearest]
                near, scores = near[scores >= least], scores[scores >= least]
            out.append((np.full(len(near), own[k]), names[near], scores))
        return pa.table([np.concatenate(part) for part in zip(*out)], schema=schema)

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, all components present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    trees: int = 24,
    share: float = 0.9,
    block_rows: int = 8192,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` other vectors found for each query, best first.

    Nearness is the inner product in double precision; ties go to the smaller id. ``is_query`` marks
    the rows to search for among all rows. Unusable vectors and rows without an id take no part;
    only vectors of equal length are compared; ids are expected to be unique. A tree range of
    ``share`` of a block's size, summed over the trees, is scored, which sets the recall. Equal vectors are indexed and
    searched once: of each such group only the ids that can be among the nearest are carried.
    """
    workspace = Workspace(vectors.sparkSession, "neighbours")
    base = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(usable(F.col("vector")) & F.col("id").isNotNull())
    same = Window.partitionBy("vector").orderBy("id")
    firsts = base.select("id", "vector", F.row_number().over(same).alias("place")).where(F.col("place") <= nearest + 1)
    classes = firsts.groupBy("vector").agg(F.min("id").alias("class"), F.sort_array(F.collect_list("id")).alias("ids"))
    classes = workspace.store(classes, "classes")
    asking = workspace.store(base.where("asks").join(classes.select("vector", "class"), "vector").select("id", "class"), "asking")
    asked = workspace.store(classes.join(asking.select("class").distinct(), "class").select("class", "vector"), "asked")

    blocks = max(1, -(-classes.count() // block_rows))
    chunks = max(1, -(-asked.count() // block_rows))
    width = F.size("vector").alias("width")
    dealt = classes.select("class", "vector", width, F.expr(f"pmod(xxhash64(class), {blocks})").alias("block"))
    dealt = dealt.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    sought = asked.select("class", "vector", width, F.expr(f"pmod(xxhash64(class), {chunks})").cast("int").alias("chunk"))
    sought = sought.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["width", "block", "chunk"]
    pairs = dealt.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(
        _searcher(nearest + 1, trees, share, seed), "query long, found long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    near = pairs.select("*", F.row_number().over(best).alias("place")).where(F.col("place") <= nearest + 1)
    ids = near.join(classes.select(F.col("class").alias("found"), "ids"), "found")
    ids = ids.select(F.col("query").alias("class"), "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    of_class = Window.partitionBy("class").orderBy(F.desc("score"), "vec_id")
    ids = ids.select("*", F.row_number().over(of_class).alias("place")).where(F.col("place") <= nearest + 1)
    answers = asking.withColumnRenamed("id", "query_id").join(ids, "class").where("query_id <> vec_id")
    return answers.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= nearest)
