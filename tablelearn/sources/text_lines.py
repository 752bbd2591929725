"""Parsers for text files held as lines (``path``, ``line_no``, ``line``).

Each parser classifies every line once: a ``reason`` column is null for a
good line and names the first failed rule otherwise.  ``good`` and
``quarantine`` are the two sides of that single classification, so they are
disjoint and together cover every input line.  All rules are JVM regular
expressions and casts; nothing runs in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.checks import DECIMAL_PATTERN, INTEGER_PATTERN, is_finite, matches, strip_space

QUARANTINE_COLS = ["line_id", "path", "line_no", "line", "reason"]


@dataclass
class Parsed:
    classified: DataFrame
    good_cols: list

    @property
    def good(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNull()).select(*self.good_cols)

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLS)


def lines_under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose path starts with ``prefix``."""
    return lines.where(F.col("path").startswith(prefix))


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule that fails, else null."""
    expr = F.lit(None).cast("string")
    for ok, reason in reversed(rules):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def _blank_and_comment(text: Column) -> list[tuple[Column, str]]:
    return [(text != "", "blank"), (~text.startswith("#"), "comment")]


def _all_decimal(arr: Column) -> Column:
    return F.forall(arr, lambda x: matches(x, DECIMAL_PATTERN))


def _finite(texts: Column) -> tuple[Column, str]:
    """The rule that no number of an array of texts is too large for a double."""
    return F.forall(texts, lambda x: is_finite(x.try_cast("double"))), "number_overflow"


def parse_ratings(lines: DataFrame) -> Parsed:
    """``user,item,rating``: integers that fit in 64 bits and a finite decimal."""
    t = strip_space("line")
    fields = F.split(t, ",", -1)
    d = lines.withColumn("_f", fields)
    f = F.col("_f")
    user = F.try_element_at(f, F.lit(1)).try_cast("bigint")
    item = F.try_element_at(f, F.lit(2)).try_cast("bigint")
    rules = _blank_and_comment(t) + [
        (F.size(f) == 3, "field_count"),
        (matches(F.try_element_at(f, F.lit(1)), INTEGER_PATTERN) & matches(F.try_element_at(f, F.lit(2)), INTEGER_PATTERN), "bad_integer"),
        (user.isNotNull() & item.isNotNull(), "integer_overflow"),
        (matches(F.try_element_at(f, F.lit(3)), DECIMAL_PATTERN), "bad_number"),
        _finite(F.array(F.try_element_at(f, F.lit(3)))),
    ]
    d = d.withColumn("reason", _first_failure(rules))
    good = d.withColumn("user_id", user).withColumn("item_id", item).withColumn(
        "rating", F.try_element_at(f, F.lit(3)).try_cast("double")
    )
    return Parsed(good, ["line_id", "path", "line_no", "user_id", "item_id", "rating"])


def parse_dense_vectors(lines: DataFrame, width_by_prefix: dict[str, int]) -> Parsed:
    """Space- or tab-separated numbers of the expected width per file family."""
    t = strip_space("line")
    width = F.lit(None).cast("int")
    for prefix, w in width_by_prefix.items():
        width = F.when(F.col("path").startswith(prefix), F.lit(w)).otherwise(width)
    d = lines.withColumn("_f", F.split(t, "[ \t]+")).withColumn("_w", width)
    f = F.col("_f")
    rules = _blank_and_comment(t) + [
        (F.size(f) == F.col("_w"), "field_count"),
        (_all_decimal(f), "bad_number"),
        _finite(f),
    ]
    d = d.withColumn("reason", _first_failure(rules))
    good = d.withColumn("features", F.transform(f, lambda x: x.try_cast("double")))
    return Parsed(good, ["line_id", "path", "features"])


def parse_labeled_points(lines: DataFrame, width: int = 8) -> Parsed:
    """``label,f1 f2 ...``: one comma, ``width`` space-separated features."""
    t = strip_space("line")
    parts = F.split(t, ",", -1)
    d = lines.withColumn("_p", parts)
    p = F.col("_p")
    feats = F.split(F.try_element_at(p, F.lit(2)), " +")
    d = d.withColumn("_f", feats)
    f = F.col("_f")
    rules = _blank_and_comment(t) + [
        (F.size(p) == 2, "comma_count"),
        (matches(F.try_element_at(p, F.lit(1)), DECIMAL_PATTERN), "bad_label"),
        (F.size(f) == width, "field_count"),
        (_all_decimal(f), "bad_number"),
        _finite(F.concat(f, F.array(F.try_element_at(p, F.lit(1))))),
    ]
    d = d.withColumn("reason", _first_failure(rules))
    good = d.withColumn("label", F.try_element_at(p, F.lit(1)).try_cast("double")).withColumn(
        "features", F.transform(f, lambda x: x.try_cast("double"))
    )
    return Parsed(good, ["line_id", "label", "features"])


_LIBSVM_PAIR = r"0*[1-9][0-9]*:" + DECIMAL_PATTERN


def parse_libsvm(lines: DataFrame) -> Parsed:
    """``label i:v ...`` with 1-based strictly ascending positive indices.

    Good rows carry 0-based ``indices`` and their ``values``; the width is
    added by the caller from the largest index over all good lines.
    """
    t = strip_space("line")
    d = lines.withColumn("_tok", F.split(t, "[ \t]+"))
    tok = F.col("_tok")
    pairs = F.slice(tok, 2, F.greatest(F.size(tok) - 1, F.lit(0)))
    d = d.withColumn("_pairs", pairs)
    pr = F.col("_pairs")
    idx = F.transform(pr, lambda x: F.try_element_at(F.split(x, ":"), F.lit(1)).try_cast("int"))
    d = d.withColumn("_idx", idx)
    ix = F.col("_idx")
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(ix) - 1, F.lit(1))),
        lambda k: (F.size(ix) <= 1) | (F.element_at(ix, k + 1) > F.element_at(ix, k)),
    )
    rules = _blank_and_comment(t) + [
        (matches(F.try_element_at(tok, F.lit(1)), DECIMAL_PATTERN), "bad_label"),
        (F.forall(pr, lambda x: matches(x, _LIBSVM_PAIR)), "bad_pair"),
        (F.forall(ix, lambda i: i.isNotNull()), "index_overflow"),
        (ascending, "not_ascending"),
        _finite(F.concat(F.slice(tok, 1, 1), F.transform(pr, lambda x: F.try_element_at(F.split(x, ":"), F.lit(2))))),
    ]
    d = d.withColumn("reason", _first_failure(rules))
    good = (
        d.withColumn("label", F.try_element_at(tok, F.lit(1)).try_cast("double"))
        .withColumn("indices", F.transform(ix, lambda i: i - 1))
        .withColumn("values", F.transform(pr, lambda x: F.try_element_at(F.split(x, ":"), F.lit(2)).try_cast("double")))
        .withColumn("_max_index", F.coalesce(F.array_max(ix), F.lit(0)))
    )
    return Parsed(good, ["line_id", "label", "indices", "values", "_max_index"])


def parse_weighted_points(lines: DataFrame) -> Parsed:
    """``label,feature``: two finite decimals; the weight is 1."""
    t = strip_space("line")
    d = lines.withColumn("_f", F.split(t, ",", -1))
    f = F.col("_f")
    rules = _blank_and_comment(t) + [
        (F.size(f) == 2, "field_count"),
        (_all_decimal(f), "bad_number"),
        _finite(f),
    ]
    d = d.withColumn("reason", _first_failure(rules))
    good = (
        d.withColumn("label", F.try_element_at(f, F.lit(1)).try_cast("double"))
        .withColumn("feature", F.try_element_at(f, F.lit(2)).try_cast("double"))
        .withColumn("weight", F.lit(1.0))
    )
    return Parsed(good, ["line_id", "label", "feature", "weight"])


def parse_baskets(lines: DataFrame) -> Parsed:
    """Space- or tab-separated item names; blank and comment lines are set aside."""
    t = strip_space("line")
    d = lines.withColumn("reason", _first_failure(_blank_and_comment(t)))
    good = d.withColumn("items", F.split(t, "[ \t]+")).withColumn("n_items", F.size("items"))
    return Parsed(good, ["line_id", "path", "items", "n_items"])
