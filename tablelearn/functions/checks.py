"""Validity predicates shared by the jobs.

Every job states which rows it accepts; these helpers express those rules as
Column predicates so that they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A finite decimal number: optional sign, digits with at most one decimal
# point, at least one digit; no exponent, NaN or infinity.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# A decimal integer: digits with an optional leading minus.
INTEGER_PATTERN = r"-?[0-9]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is not null, not NaN and not infinite."""
    # NaN compares above every number in Spark, so one comparison covers NaN.
    return F.coalesce(F.abs(col_of(c)) < F.lit(INF), F.lit(False))


def valid_rating(c="rating") -> Column:
    """A rating is present and on the 1..5 scale."""
    r = col_of(c)
    return r.isNotNull() & (r >= 1.0) & (r <= 5.0)


def finite_vector(c, width: int | None = None) -> Column:
    """The array is not null, has ``width`` elements (if given) and all are finite."""
    v = col_of(c)
    ok = v.isNotNull() & F.coalesce(F.forall(v, lambda x: is_finite(x)), F.lit(False))
    if width is not None:
        ok = ok & (F.size(v) == width)
    return ok


def non_negative_vector(c) -> Column:
    return F.coalesce(F.forall(col_of(c), lambda x: x >= 0), F.lit(False))


def strictly_ascending(c) -> Column:
    """Every element is larger than the one before it (true for 0 or 1 element)."""
    v = col_of(c)
    return F.coalesce(
        F.forall(
            F.sequence(F.lit(1), F.greatest(F.size(v) - 1, F.lit(1))),
            lambda k: (F.size(v) <= 1) | (F.element_at(v, k + 1) > F.element_at(v, k)),
        ),
        F.lit(False),
    )


def matches(c, pattern: str) -> Column:
    """The whole string matches the regular expression."""
    return F.coalesce(col_of(c).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, FF, VT)."""
    return F.regexp_replace(col_of(c), r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$", "")
