"""Principal components of min-max scaled features, fitted in one distributed aggregate.

The covariance of scaled features is cov(x, y) / (range_x * range_y), so the ranges and the
sample covariances of the unscaled features come from a single pass; only the d x d matrix
reaches the driver, where a symmetric eigendecomposition yields the components.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class PcaFit:
    features: list[str]
    n: int
    mins: dict[str, float]
    maxs: dict[str, float]
    covariance: np.ndarray  # of the scaled features
    eigenvalues: np.ndarray  # descending
    components: np.ndarray  # rows are unit eigenvectors, component 1 first
    extras: dict[str, object] = field(default_factory=dict)

    @property
    def ranges(self) -> dict[str, float]:
        return {f: self.maxs[f] - self.mins[f] for f in self.features}

    @property
    def variance_ratios(self) -> np.ndarray:
        return self.eigenvalues / self.eigenvalues.sum()

    @property
    def weights(self) -> dict[str, float]:
        """raw_j = sum_i |V[i, j]| * ratio_i, normalised to sum to 1."""
        raw = np.abs(self.components).T @ self.variance_ratios
        w = raw / raw.sum()
        return {f: float(w[j]) for j, f in enumerate(self.features)}

    def components_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        ratios = self.variance_ratios
        for i in range(len(self.features)):
            for j, f in enumerate(self.features):
                rows.append((i + 1, f, float(abs(self.components[i, j])), float(ratios[i])))
        schema = T.StructType(
            [
                T.StructField("component", T.IntegerType()),
                T.StructField("feature", T.StringType()),
                T.StructField("abs_loading", T.DoubleType()),
                T.StructField("variance_ratio", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())])
        return spark.createDataFrame(list(self.weights.items()), schema)


@dataclass
class Moments:
    """Per-feature count, mean and extremes of the data the components are fitted on."""

    n: int
    means: dict[str, float]
    mins: dict[str, float]
    maxs: dict[str, float]


def feature_moments(df: DataFrame, features: list[str]) -> Moments:
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(f).alias(f"_mean_{f}") for f in features],
        *[F.min(f).alias(f"_min_{f}") for f in features],
        *[F.max(f).alias(f"_max_{f}") for f in features],
    ).first()
    return Moments(
        n=int(row["_n"]),
        means={f: float(row[f"_mean_{f}"]) for f in features},
        mins={f: float(row[f"_min_{f}"]) for f in features},
        maxs={f: float(row[f"_max_{f}"]) for f in features},
    )


def fit_pca(imputed: DataFrame, features: list[str], moments: Moments | None = None) -> PcaFit:
    """Fit ranges and principal components of the scaled features over all rows pooled.

    With ``moments`` known (count, means, extremes), one pass sums the centred cross-products,
    a two-pass covariance that stays accurate for features in the tens of thousands. Fewer than
    two rows or zero total variance is an error.
    """
    d = len(features)
    if d == 0:
        raise ValueError("no feature has any value, so nothing can be scored")
    if moments is None:
        moments = feature_moments(imputed, features)
    n = moments.n
    if n < 2:
        raise ValueError(f"principal components need at least two rows, got {n}")
    centred = {f: F.col(f) - F.lit(moments.means[f]) for f in features}
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(centred[features[i]] * centred[features[j]]).alias(f"_cp_{i}_{j}"))
    row = imputed.agg(*aggs).first()
    ranges = np.array([moments.maxs[f] - moments.mins[f] for f in features])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"_cp_{i}_{j}"]
            v = 0.0 if v is None or ranges[i] == 0 or ranges[j] == 0 else float(v) / (n - 1) / (ranges[i] * ranges[j])
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    comps = vecs[:, order].T
    if not vals.sum() > 0:
        raise ValueError("the scaled features have zero total variance")
    return PcaFit(
        features=list(features),
        n=n,
        mins=dict(moments.mins),
        maxs=dict(moments.maxs),
        covariance=cov,
        eigenvalues=vals,
        components=comps,
    )
