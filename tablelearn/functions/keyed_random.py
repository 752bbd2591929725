"""Reproducible randomness keyed by data, not by partition layout.

``uniform(key, seed)`` maps a key to a number in (0, 1): the first 8 hex digits
of ``md5(seed || ':' || key)``, plus one half, divided by 2^32.  The same key
and seed always give the same number, whatever the partitioning, and DuckDB
computes the same value with the same string functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def key_string(*parts) -> Column:
    """Join key parts with ':' after casting each one to a string."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def uniform(key: Column, seed: int) -> Column:
    """A uniform draw in (0, 1) determined by ``key`` and ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / TWO_32


def normal(key: Column, seed: int) -> Column:
    """A standard normal draw (Box-Muller on two keyed uniforms)."""
    u1 = uniform(F.concat(key.cast("string"), F.lit(":a")), seed)
    u2 = uniform(F.concat(key.cast("string"), F.lit(":b")), seed)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
