"""Positional zip of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.operators.rows import index_by_key


def zip_by_position(left: DataFrame, right: DataFrame, key: str, pos_col: str = "pos",
                    right_key: str | None = None) -> DataFrame:
    """Pair the i-th row of each side, each side in ascending order of its unique key.

    Both sides must have the same number of rows; otherwise a ValueError is
    raised and nothing is returned.  Rows are numbered with range buckets, so
    neither side passes through a single task.
    """
    nl, nr = left.count(), right.count()
    if nl != nr:
        raise ValueError(f"cannot zip tables of {nl} and {nr} rows")
    li = index_by_key(left, key, pos_col)
    ri = index_by_key(right, right_key or key, pos_col)
    return li.join(ri, pos_col)
