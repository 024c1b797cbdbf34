"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is described by the mean and covariance of its transformed
statistics; covariances shrink towards their own diagonal and the pooled one, so that rare classes and constant
statistics stay invertible. A document's score is the posterior probability of good quality, from
the difference of the two Gaussian log densities. Their Mahalanobis terms use Cholesky factors
computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.text_arrays import slices, word_bounds, word_hashes

#: Byte classes counted in each text; every other byte from 0x80 on belongs to a non-ASCII letter.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
    "blank": b" \t",
}
STATISTICS = (*BYTE_CLASSES, "words", "word_length", "distinct", "repeated", "known")


def _lookup() -> np.ndarray:
    table = np.full(256, len(BYTE_CLASSES), dtype=np.uint8)
    for k, members in enumerate(BYTE_CLASSES.values()):
        table[list(members)] = k
    return table


_CLASS_OF = _lookup()


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; empty and NULL texts have those of no words.

    Shares are taken as log odds and counts as logarithms, both smoothed by a small count, which
    brings their distributions close enough to a Gaussian.
    """
    out = np.zeros((len(column), len(STATISTICS)))
    kinds = len(BYTE_CLASSES) + 1
    for row, data, offsets in slices(column):
        texts = len(offsets) - 1
        lengths = np.diff(offsets)
        owner = np.repeat(np.arange(texts, dtype=np.int64) * kinds, lengths)
        counts = np.bincount(owner + _CLASS_OF[data], minlength=texts * kinds).reshape(texts, kinds)
        starts, ends, text = word_bounds(data, offsets)
        words = np.bincount(text, minlength=texts)
        hashes = word_hashes(data, starts, ends)
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        distinct = np.bincount(text[order], weights=new, minlength=texts)
        run = np.diff(np.append(np.flatnonzero(new), len(order)))
        most = np.zeros(texts)
        np.maximum.at(most, text[order][new], run)
        short = np.bincount(text, weights=(ends - starts) <= 3, minlength=texts)

        def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

        stats = [odds(counts[:, k], lengths) for k in range(len(BYTE_CLASSES))]
        stats += [np.log(words + 1.0), np.log((lengths + 1.0) / (words + 1.0)), odds(distinct, words), odds(most, words), odds(short, words)]
        out[row : row + texts] = np.stack(stats, axis=1)
    return out


@dataclass(frozen=True)
class QuadraticModel:
    """Class means, inverse Cholesky factors and log weights; class 1 is good quality."""

    means: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1."""
        density = [
            weight - 0.5 * np.square((statistics - mean) @ factor.T).sum(axis=1)
            for mean, factor, weight in zip(self.means, self.whitening, self.weights)
        ]
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -700.0, 700.0)))


def fit_model(statistics: np.ndarray, labels: np.ndarray, pooling: float = 0.5, diagonal: float = 0.02) -> QuadraticModel | None:
    """Fit both classes; None if a class has fewer than two rows.

    A class covariance is mixed with the pooled one by ``pooling`` and with its own diagonal by
    ``diagonal``; a small ridge keeps statistics that never vary from dominating.
    """
    own = [statistics[labels == c] for c in (0, 1)]
    if min(map(len, own)) < 2:
        return None
    spreads = [np.cov(rows.T) for rows in own]
    pooled = sum(len(rows) * spread for rows, spread in zip(own, spreads)) / len(statistics)
    whitening, weights = [], []
    for rows, spread in zip(own, spreads):
        spread = (1 - pooling) * spread + pooling * pooled
        spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(spread)) + 1e-3 * np.eye(len(spread))
        factor = np.linalg.inv(np.linalg.cholesky(spread))
        whitening.append(factor)
        weights.append(np.log(len(rows) / len(statistics)) + np.log(np.diag(factor)).sum())
    return QuadraticModel(np.stack([rows.mean(axis=0) for rows in own]), np.stack(whitening), np.array(weights))


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = document_statistics(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T)], names=["label", *STATISTICS])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = 20_000,
) -> QuadraticModel | None:
    """Fit on labelled documents, at most ``sample_rows`` of them, chosen by a hash of their ids.

    Labels other than 0 and 1 are left out. Without two rows of each class there is no model.
    """
    chosen = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "label int, " + ", ".join(f"{name} double" for name in STATISTICS)
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(_statistics_of, schema).toArrow()
    labels_seen = rows.column("label").to_numpy()
    return fit_model(np.stack([rows.column(name).to_numpy() for name in STATISTICS], axis=1), labels_seen)


def quality_score(model: QuadraticModel | None):
    """A column function: text to its probability of good quality, also for empty and NULL texts.

    Without a model every text scores 0.5.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(text), 0.5))
        return pa.array(model.probability(document_statistics(text)))

    return score
