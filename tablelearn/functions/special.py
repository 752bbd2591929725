"""Special functions needed for test statistics (no SciPy dependency)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300


def _lower_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by its continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_survival(statistic: float, dof: float) -> float | None:
    """Upper tail P(X >= statistic) of the chi-squared distribution."""
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    if statistic <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower_series(a, x))
    return _upper_fraction(a, x)


@F.pandas_udf(T.DoubleType())
def chi2_survival_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised chi-squared upper tail for a column of statistics."""
    out = [chi2_survival(s, d) if pd.notna(s) and pd.notna(d) else None
           for s, d in zip(statistic.tolist(), dof.tolist())]
    return pd.Series(np.array(out, dtype="float64"))


def kolmogorov_survival(scaled: Column, terms: int = 30) -> Column:
    """Upper tail of the Kolmogorov distribution; 1 below 0.2, where the rest is under 1e-12.

    From 0.2 on, 30 terms of the alternating series reach full double precision.
    """
    series = sum((-1) ** (k - 1) * F.exp(-2.0 * k * k * scaled * scaled) for k in range(1, terms + 1))
    return F.when(scaled < 0.2, 1.0).when(2 * series < _TINY, 0.0).otherwise(2 * series)
