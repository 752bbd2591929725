"""Text cleaning and tokenising.

Tokenising is a JVM regular expression.  Product-name cleaning needs Unicode
NFKC normalisation, which Spark SQL lacks, so it is one Arrow-batched pandas
UDF that cleans whole item lists.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.checks import col_of

_SPACE_RUN = re.compile(r"\s+")


def clean_name(name: str | None) -> str | None:
    """NFKC form, full lower case, trimmed, inner white space runs made one space."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).lower()
    return _SPACE_RUN.sub(" ", text).strip()


def clean_list(items) -> list[str] | None:
    """Cleaned names without nulls, empties and repeats, in first-seen order."""
    if items is None:
        return None
    seen: dict[str, None] = {}
    for item in items:
        c = clean_name(item)
        if c:
            seen.setdefault(c, None)
    return list(seen)


@F.pandas_udf(T.ArrayType(T.StringType()))
def clean_item_lists(lists: pd.Series) -> pd.Series:
    return pd.Series([clean_list(x) for x in lists])


def tokens(c) -> Column:
    """Lower-cased text split on runs of characters that are neither letters nor digits."""
    parts = F.split(F.lower(col_of(c)), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: t != "")
