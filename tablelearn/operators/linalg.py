"""Decompositions of tall matrices: PCA, truncated SVD and least squares.

Spark reduces the rows to d x d moment matrices in one pass; the small
eigenproblem is solved with NumPy on the driver; projections back onto the
rows (the left singular vectors) are distributed column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions import vectors as V
from tablelearn.operators.stats import collect_moments, covariance_matrix


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest magnitude (first on ties) is positive."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, k])))
        if out[idx, k] < 0:
            out[:, k] = -out[:, k]
    return out


def top_eigen(m: np.ndarray, k: int):
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], sign_fixed(vecs[:, order])


def principal_components(df: DataFrame, vector: str, d: int, k: int):
    """(eigenvalues, d x k loadings) of the sample covariance, largest first."""
    cov = covariance_matrix(df, vector, d)
    if cov is None:
        return np.zeros(0), np.zeros((d, 0))
    return top_eigen(cov, min(k, d))


def truncated_svd(df: DataFrame, vector: str, d: int, k: int, rcond: float = 1e-7):
    """(singular values, d x r right vectors) keeping values above rcond * largest."""
    _, _, g = collect_moments(df, vector, d)
    vals, vecs = top_eigen(g, min(k, d))
    s = np.sqrt(np.clip(vals, 0.0, None))
    if s.size == 0 or s[0] == 0:
        return np.zeros(0), np.zeros((d, 0))
    keep = s > rcond * s[0]
    return s[keep], vecs[:, keep]


def left_singular_rows(df: DataFrame, key: str, vector: str, s: np.ndarray, v: np.ndarray) -> DataFrame:
    """U = A V / s for every row, keyed by ``key`` (a distributed projection)."""
    parts = [
        V.dot_constant(vector, [float(x) for x in v[:, c]]) / float(s[c]) for c in range(len(s))
    ]
    return df.select(key, F.array(*parts).alias("u") if parts else F.array().cast("array<double>").alias("u"))


def solve_moments(ata: np.ndarray, atb: np.ndarray, rcond: float = 1e-7) -> tuple[np.ndarray, int]:
    """Minimum-norm X minimising |A X - B|^2 from A'A and A'B, and the numerical rank of A.

    A'A is factorised once, however many columns B has.
    """
    vals, vecs = np.linalg.eigh(ata)
    s = np.sqrt(np.clip(vals, 0.0, None))
    keep = s > rcond * s.max(initial=0.0)
    scaled = (vecs[:, keep].T @ atb).T / vals[keep]
    return vecs[:, keep] @ scaled.T, int(keep.sum())


def least_squares(df: DataFrame, vector: str, label: str, d: int, rcond: float = 1e-7):
    """Minimum-norm x minimising |A x - b|^2, and the numerical rank of A."""
    _, _, z = collect_moments(df, vector, d, extra_cols=[label])
    return solve_moments(z[:d, :d], z[:d, d], rcond)


def ridge_from_moments(moments, penalty: float, intercept: bool) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising mean((w.x + b - y)^2) / 2 + penalty |w|^2 / 2.

    ``moments`` are the row count, sums and cross products of the features and the label,
    which comes last.  The intercept is not penalised; without rows all are 0.
    """
    n, sums, z = moments
    if not n:
        return np.zeros(len(sums) - 1), 0.0
    mean = sums / n if intercept else np.zeros(len(sums))
    z = z / n - np.outer(mean, mean)
    weights, _ = solve_moments(z[:-1, :-1] + penalty * np.eye(len(z) - 1), z[:-1, -1])
    return weights, float(mean[-1] - weights @ mean[:-1])


def squared_error(moments, weights: np.ndarray, intercept: float) -> float:
    """Sum of squared errors of a linear model over the rows that ``moments`` sum up."""
    n, sums, z = moments
    line = np.append(weights, -1.0)
    return max(0.0, float(line @ z @ line + 2 * intercept * (line @ sums) + n * intercept**2))
