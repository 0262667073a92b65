"""Feature vectors, z-scores and principal components as DataFrame expressions.

Fitting runs one aggregate pass per step and returns only model-sized state
to the driver (d means and deviations, a d x d covariance).  Applying a
fitted model is a projection of literal-weighted column expressions, so it
stays inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_features(columns: list[str | Column], names: list[str] | None = None) -> list[Column]:
    """Feature columns as doubles that fail the job on a NULL or NaN value.

    Mirrors a vector assembler's default: a missing value is an error, not a
    silently dropped or zero-filled row.  Drop or fill missing values first.
    ``names`` label the features in the error message.
    """
    out = []
    for i, c in enumerate(columns):
        name = names[i] if names else (c if isinstance(c, str) else f"feature {i}")
        x = _col(c).cast("double")
        out.append(
            F.when(
                x.isNull() | F.isnan(x),
                F.raise_error(F.lit(f"{name} is NULL or NaN; drop or fill missing values first")),
            ).otherwise(x)
        )
    return out


def assemble(df: DataFrame, columns: list[str], keep: list[str], out: str = "features") -> DataFrame:
    """``keep`` columns and ``out`` = array of the feature columns in order; NULL or NaN fails."""
    return df.select(*keep, F.array(*checked_features(columns)).alias(out))


def finite(c: str | Column) -> Column:
    """Non-NULL, not NaN and not infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_finite(columns: list[str | Column]) -> Column:
    return reduce(lambda a, b: a & b, [finite(c) for c in columns])


@dataclass(frozen=True)
class Standardizer:
    """Per-feature mean and sample deviation (divisor n - 1)."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    rows: int

    def z(self, columns: list[str | Column]) -> list[Column]:
        """``(x - mean) / deviation``, and 0 for a constant feature."""
        out = []
        for c, m, s in zip(columns, self.means, self.deviations):
            x = _col(c).cast("double")
            out.append(F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s))
        return out

    def as_dict(self) -> dict:
        return {"means": list(self.means), "deviations": list(self.deviations), "rows": self.rows}


def fit_standardizer(df: DataFrame, columns: list[str | Column]) -> Standardizer:
    """Means and sample deviations of ``columns`` in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        x = _col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    d = len(columns)
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(d))
    devs = tuple(float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(d))
    return Standardizer(means, devs, int(row["n"]))


@dataclass(frozen=True)
class Projection:
    """Top principal axes of a covariance matrix.

    ``loadings[i][j]`` is the weight of input ``i`` in component ``j``.  Each
    axis is oriented so that its largest-magnitude weight is positive, which
    makes the signs reproducible; distances are unaffected.
    """

    eigenvalues: tuple[float, ...]
    loadings: tuple[tuple[float, ...], ...]
    rows: int

    @property
    def k(self) -> int:
        return len(self.loadings[0]) if self.loadings else 0

    @property
    def trace(self) -> float:
        return float(sum(self.eigenvalues))

    def explained(self) -> list[float]:
        t = self.trace
        return [ev / t if t else float("nan") for ev in self.eigenvalues[: self.k]]

    def scores(self, columns: list[str | Column]) -> list[Column]:
        """Component scores ``x . v_j``, not rescaled and not re-centred."""
        out = []
        for j in range(self.k):
            terms = [_col(c) * F.lit(self.loadings[i][j]) for i, c in enumerate(columns)]
            out.append(reduce(lambda a, b: a + b, terms))
        return out

    def as_dict(self) -> dict:
        return {"eigenvalues": list(self.eigenvalues), "loadings": [list(r) for r in self.loadings], "rows": self.rows}


def covariance(df: DataFrame, columns: list[str | Column]) -> tuple[np.ndarray, int]:
    """Sample covariance (divisor n - 1) of ``columns`` in one aggregate pass.

    The pass sums every product ``x_i * x_j`` (i <= j) next to the column sums;
    only the d x d result reaches the driver, whatever the row count.  Inputs
    are expected to be centred (z-scores), which keeps the sums well conditioned.
    """
    d = len(columns)
    xs = [_col(c).cast("double") for c in columns]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(xs[i]).alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n < 2:
        raise ValueError(f"principal components need at least two rows, found {n}")
    sums = np.array([row[f"s{i}"] or 0.0 for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = ((row[f"p{i}_{j}"] or 0.0) - sums[i] * sums[j] / n) / (n - 1)
            cov[i, j] = cov[j, i] = v
    return cov, n


def principal_axes(cov: np.ndarray, k: int, rows: int) -> Projection:
    """Eigen-decomposition of a small symmetric matrix, largest eigenvalues first."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = vectors[:, order[:k]]
    for j in range(vectors.shape[1]):
        pivot = int(np.argmax(np.abs(vectors[:, j])))
        if vectors[pivot, j] < 0:
            vectors[:, j] = -vectors[:, j]
    values = np.clip(values, 0.0, None)
    return Projection(
        tuple(float(v) for v in values),
        tuple(tuple(float(x) for x in row) for row in vectors),
        rows,
    )


def fit_standardized_projection(
    df: DataFrame, columns: list[str | Column], k: int = 2
) -> tuple[Standardizer, Projection]:
    """Z-score statistics and the principal axes of the z-scores.

    Two JVM passes over the feature vectors: MLlib's ``Summarizer`` gives the
    count, means and sample deviations (numerically stable online merging),
    and ``Correlation.corr`` the Pearson correlation matrix, which *is* the
    sample covariance of the z-scores.  Both aggregate d-sized (d x d) state
    per partition, so they stay cheap for wide vectors and any row count.  A
    constant feature has z = 0 and contributes zeros.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation, Summarizer

    d = len(columns)
    vectors = df.select(
        array_to_vector(F.array(*[_col(c).cast("double") for c in columns])).alias("__v")
    )
    summary = vectors.select(
        Summarizer.metrics("count", "mean", "std").summary(F.col("__v")).alias("s")
    ).first()["s"]
    n = int(summary["count"])
    if n < 2:
        raise ValueError(f"principal components need at least two rows, found {n}")
    means = tuple(float(x) for x in summary["mean"].toArray())
    devs = tuple(float(x) if np.isfinite(x) else 0.0 for x in summary["std"].toArray())
    standardizer = Standardizer(means, devs, n)
    corr = Correlation.corr(vectors, "__v").first()[0].toArray()
    cov = np.where(np.isfinite(corr), corr, 0.0)
    for i in range(d):
        cov[i, i] = 1.0 if devs[i] else 0.0
        if not devs[i]:
            cov[i, :] = 0.0
            cov[:, i] = 0.0
    return standardizer, principal_axes(cov, k, n)


def fit_projection(df: DataFrame, columns: list[str | Column], k: int = 2) -> Projection:
    """Principal axes of ``columns`` (already standardized) keeping the top ``k``."""
    cov, n = covariance(df, columns)
    return principal_axes(cov, k, n)
