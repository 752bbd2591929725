"""Vector operations as Column expressions over ``ARRAY<DOUBLE>`` columns.

Indices are 0-based; a negative index counts from the end.  Slices are
inclusive of both ends, as in the vector library these operations mirror.
Everything here is a JVM higher-order function, so it stays inside codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.checks import col_of

_EXACT_INTEGER = 2.0 ** 52


def build_constant(width: int, value: float) -> Column:
    """A vector of ``width`` copies of ``value`` (zeros, ones, fill)."""
    return F.array_repeat(F.lit(float(value)), width)


def build_range(start: int, stop: int, step: int = 1) -> Column:
    """The half-open range start, start+step, ... before stop, as doubles."""
    if (stop - start) * step <= 0:
        return F.array().cast("array<double>")
    last = stop - (1 if step > 0 else -1)
    return F.transform(F.sequence(F.lit(start), F.lit(last), F.lit(step)), lambda x: x.cast("double"))


def fit_width(c, width: int) -> Column:
    """Truncate to ``width`` elements or append zeros up to it."""
    v = col_of(c)
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(v), F.lit(0)))
    return F.when(F.size(v) >= width, F.slice(v, 1, width)).otherwise(F.concat(v, pad))


def get(c, index: int) -> Column:
    """One element; negative indices count from the end."""
    return F.element_at(col_of(c), index + 1 if index >= 0 else index)


def slice_inclusive(c, start: int, stop: int, step: int = 1) -> Column:
    """Elements start..stop inclusive with a step; a negative stop counts from the end."""
    v = col_of(c)
    n = F.size(v)
    lo = F.lit(start) if start >= 0 else n + start
    hi = F.lit(stop) if stop >= 0 else n + stop
    if step == 1:
        return F.slice(v, lo + 1, F.greatest(hi - lo + 1, F.lit(0)))
    if step > 0:
        ok = hi >= lo
    else:
        ok = lo >= hi
    idx = F.when(ok, F.sequence(lo, hi, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.element_at(v, i + 1))


def assign(c, start: int, stop: int, value) -> Column:
    """Replace elements start..stop (inclusive) by a scalar or by a list of values."""
    v = col_of(c)
    if isinstance(value, (list, tuple)):
        vals = F.array(*[F.lit(float(x)) for x in value])
        return F.transform(
            v, lambda x, i: F.when((i >= start) & (i <= stop), F.element_at(vals, i - start + 1)).otherwise(x)
        )
    return F.transform(v, lambda x, i: F.when((i >= start) & (i <= stop), F.lit(float(value))).otherwise(x))


def concat(*cols) -> Column:
    return F.concat(*[col_of(c) for c in cols])


def dot(a, b) -> Column:
    """Inner product of two equally long vectors."""
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def dot_constant(c, weights: Sequence[float]) -> Column:
    return dot(c, F.array(*[F.lit(float(w)) for w in weights]))


def squared_norm(c) -> Column:
    return F.aggregate(col_of(c), F.lit(0.0), lambda acc, x: acc + x * x)


def total(c) -> Column:
    return F.aggregate(col_of(c), F.lit(0.0), lambda acc, x: acc + x)


def cumulative_sum(c) -> Column:
    """Inclusive prefix sums."""
    return F.aggregate(
        col_of(c),
        F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + x)),
    )


def logical_and(a, b) -> Column:
    return F.zip_with(col_of(a), col_of(b), lambda x, y: x & y)


def logical_or(a, b) -> Column:
    return F.zip_with(col_of(a), col_of(b), lambda x, y: x | y)


def logical_not(a) -> Column:
    return F.transform(col_of(a), lambda x: ~x)


def any_nonzero(c) -> Column:
    return F.exists(col_of(c), lambda x: x != 0)


def all_nonzero(c) -> Column:
    return F.forall(col_of(c), lambda x: x != 0)


def _integral(x: Column, rounded: Column) -> Column:
    # Doubles this large are whole numbers already; keep them (and NaN) unchanged.
    return F.when(F.abs(x) < _EXACT_INTEGER, rounded.cast("double")).otherwise(x)


def round_half_up(c) -> Column:
    """floor(x + 0.5): halves round up, so -2.5 gives -2."""
    return F.transform(col_of(c), lambda x: _integral(x, F.floor(x + 0.5)))


def ceiling(c) -> Column:
    return F.transform(col_of(c), lambda x: _integral(x, F.ceil(x)))


def floor(c) -> Column:
    return F.transform(col_of(c), lambda x: _integral(x, F.floor(x)))


def sign(c) -> Column:
    return F.transform(col_of(c), lambda x: F.signum(x))


def magnitude(c) -> Column:
    return F.transform(col_of(c), lambda x: F.abs(x))


def squared_distance(a, b) -> Column:
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, x: acc + x)


def tabulate(width: int, fn) -> Column:
    """A vector whose element k is ``fn(k)`` for a Column index k (0-based)."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: fn(k).cast("double"))


def uniform_vector(width: int, key, seed: int) -> Column:
    """``width`` keyed uniform draws in (0, 1), fixed by the row key and seed."""
    from tablelearn.functions.keyed_random import uniform

    k = col_of(key).cast("string")
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda j: uniform(F.concat_ws(":", k, j.cast("string")), seed))


def expand_to(c, high) -> Column:
    """The integers c, c + 1, ..., high, or an empty array when c > high (for explode)."""
    x = col_of(c)
    hi = high if isinstance(high, Column) else F.lit(high)
    return F.when(x <= hi, F.sequence(x, hi)).otherwise(F.array().cast("array<int>"))
