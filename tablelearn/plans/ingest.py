"""Jobs over raw text files held as lines: parsing, quarantine and inventories.

``raw_lines`` holds one row per stored line (``path``, ``line_no``, ``line``).
File families are told apart by the path prefix ``ml/<kind>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.checks import strip_space
from tablelearn.operators.pipe import first_lines
from tablelearn.sources import text_lines as tl
from tablelearn.sources.sinks import append_unseen
from tablelearn.sources.tables import read_table

DENSE_WIDTHS = {"ml/stats/": 5, "ml/kmeans/": 3}


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def _kind(path_col="path"):
    return F.try_element_at(F.split(F.col(path_col), "/"), F.lit(2))


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows from every good line of the rating files."""
    return tl.parse_ratings(tl.lines_under(raw_lines(spark, data_dir), "ml/ratings/")).good


_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_STRIP = r"regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g')"

INGEST_RATING_FILES_SQL = f"""
WITH s AS (SELECT line_id, path, line_no, string_split({_STRIP}, ',') AS f
           FROM raw_lines WHERE starts_with(path, 'ml/ratings/'))
SELECT line_id, path, line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating
FROM s WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '{_DEC}')
"""


def ingest_rating_files_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Parse every rating file into ``<out_dir>/ratings`` and ``<out_dir>/quarantine``.

    Both tables are keyed by line_id and appended idempotently, so a rerun or
    a restart after a stop loads each line once.
    """
    parsed = tl.parse_ratings(tl.lines_under(raw_lines(spark, data_dir), "ml/ratings/"))
    parsed.classified.persist()
    added = append_unseen(spark, parsed.good, f"{out_dir}/ratings", "line_id")
    rejected = append_unseen(spark, parsed.quarantine, f"{out_dir}/quarantine", "line_id")
    parsed.classified.unpersist()
    return {"loaded": added, "quarantined": rejected}


def parse_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors from the statistics (width 5) and k-means (width 3) number files."""
    lines = raw_lines(spark, data_dir).where(
        F.col("path").startswith("ml/stats/") | F.col("path").startswith("ml/kmeans/")
    )
    return tl.parse_dense_vectors(lines, DENSE_WIDTHS).good


PARSE_DENSE_VECTORS_SQL = f"""
WITH s AS (SELECT line_id, path, regexp_split_to_array({_STRIP}, '[ \t]+') AS f,
                  CASE WHEN starts_with(path, 'ml/stats/') THEN 5 ELSE 3 END AS w
           FROM raw_lines WHERE starts_with(path, 'ml/stats/') OR starts_with(path, 'ml/kmeans/'))
SELECT line_id, path, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
FROM s WHERE len(f) = w AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{_DEC}')))
"""


def parse_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples from ``label,f1 ... f8`` lines."""
    return tl.parse_labeled_points(tl.lines_under(raw_lines(spark, data_dir), "ml/points/")).good


PARSE_LABELED_POINTS_SQL = f"""
WITH s AS (SELECT line_id, string_split({_STRIP}, ',') AS p FROM raw_lines WHERE starts_with(path, 'ml/points/')),
t AS (SELECT line_id, p, CASE WHEN len(p) = 2 THEN regexp_split_to_array(p[2], ' +') END AS f FROM s)
SELECT line_id, CAST(p[1] AS DOUBLE) AS label, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
FROM t WHERE len(p) = 2 AND regexp_full_match(p[1], '{_DEC}') AND len(f) = 8
  AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '{_DEC}')))
"""


def parse_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse examples with 0-based indices and the width inferred from all files."""
    good = tl.parse_libsvm(tl.lines_under(raw_lines(spark, data_dir), "ml/libsvm/")).good
    width = good.agg(F.max("_max_index")).collect()[0][0] or 0
    return good.select("line_id", "label", "indices", "values", F.lit(int(width)).alias("width"))


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item list per kept basket line (blank and comment lines set aside)."""
    return tl.parse_baskets(tl.lines_under(raw_lines(spark, data_dir), "ml/baskets/")).good


PARSE_BASKETS_SQL = f"""
WITH s AS (SELECT line_id, path, {_STRIP} AS t FROM raw_lines WHERE starts_with(path, 'ml/baskets/'))
SELECT line_id, path, regexp_split_to_array(t, '[ \t]+') AS items,
       CAST(len(regexp_split_to_array(t, '[ \t]+')) AS INTEGER) AS n_items
FROM s WHERE t <> '' AND NOT starts_with(t, '#')
"""


def parse_weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted observations (weight 1) from ``label,feature`` lines."""
    return tl.parse_weighted_points(tl.lines_under(raw_lines(spark, data_dir), "ml/isotonic/")).good


PARSE_WEIGHTED_POINTS_SQL = f"""
WITH s AS (SELECT line_id, string_split({_STRIP}, ',') AS f FROM raw_lines WHERE starts_with(path, 'ml/isotonic/'))
SELECT line_id, CAST(f[1] AS DOUBLE) AS label, CAST(f[2] AS DOUBLE) AS feature, 1.0 AS weight
FROM s WHERE len(f) = 2 AND regexp_full_match(f[1], '{_DEC}') AND regexp_full_match(f[2], '{_DEC}')
"""


def parse_text_job(spark: SparkSession, data_dir: str, out_dir: str, kind: str) -> dict:
    """Write the good rows and the quarantine of one file family, idempotently."""
    lines = raw_lines(spark, data_dir)
    parsers = {
        "ratings": lambda: tl.parse_ratings(tl.lines_under(lines, "ml/ratings/")),
        "points": lambda: tl.parse_labeled_points(tl.lines_under(lines, "ml/points/")),
        "libsvm": lambda: tl.parse_libsvm(tl.lines_under(lines, "ml/libsvm/")),
        "baskets": lambda: tl.parse_baskets(tl.lines_under(lines, "ml/baskets/")),
        "isotonic": lambda: tl.parse_weighted_points(tl.lines_under(lines, "ml/isotonic/")),
        "vectors": lambda: tl.parse_dense_vectors(
            lines.where(F.col("path").startswith("ml/stats/") | F.col("path").startswith("ml/kmeans/")),
            DENSE_WIDTHS),
    }
    parsed = parsers[kind]()
    added = append_unseen(spark, parsed.good, f"{out_dir}/{kind}", "line_id")
    rejected = append_unseen(spark, parsed.quarantine, f"{out_dir}/{kind}_quarantine", "line_id")
    return {"loaded": added, "quarantined": rejected}


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: kind, line count, blank lines, characters and last line number."""
    return raw_lines(spark, data_dir).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(strip_space("line") == "", 1)).alias("blank_lines"),
        F.sum(F.length("line")).cast("bigint").alias("chars"),
        F.max("line_no").alias("last_line_no"),
    ).select("path", _kind().alias("kind"), "lines", "blank_lines", "chars", "last_line_no")


RAW_FILE_INVENTORY_SQL = f"""
SELECT path, split_part(path, '/', 2) AS kind, count(*) AS lines,
       count(*) FILTER (WHERE {_STRIP} = '') AS blank_lines,
       CAST(sum(length(line)) AS BIGINT) AS chars, max(line_no) AS last_line_no
FROM raw_lines GROUP BY path
"""


def line_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and outcome: how many lines passed their format and why others failed."""
    lines = raw_lines(spark, data_dir)
    families = [
        tl.parse_ratings(tl.lines_under(lines, "ml/ratings/")),
        tl.parse_labeled_points(tl.lines_under(lines, "ml/points/")),
        tl.parse_libsvm(tl.lines_under(lines, "ml/libsvm/")),
        tl.parse_baskets(tl.lines_under(lines, "ml/baskets/")),
        tl.parse_weighted_points(tl.lines_under(lines, "ml/isotonic/")),
        tl.parse_dense_vectors(
            lines.where(F.col("path").startswith("ml/stats/") | F.col("path").startswith("ml/kmeans/")),
            DENSE_WIDTHS),
    ]
    known = None
    for p in families:
        part = p.classified.select("path", F.coalesce("reason", F.lit("ok")).alias("reason"))
        known = part if known is None else known.unionByName(part)
    prefixes = ["ml/ratings/", "ml/points/", "ml/libsvm/", "ml/baskets/", "ml/isotonic/", "ml/stats/", "ml/kmeans/"]
    other = lines.where(~F.greatest(*[F.col("path").startswith(x) for x in prefixes])).select(
        "path", F.lit("unknown_format").alias("reason")
    )
    return known.unionByName(other).groupBy("path", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    ).select(
        "path", _kind().alias("kind"),
        F.when(F.col("reason") == "ok", "good").otherwise("rejected").alias("status"),
        "reason", "lines",
    )


def pipe_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's lines piped in order through ``head -n 1``: its first line."""
    return first_lines(raw_lines(spark, data_dir), "path", "line_no", "line")


PIPE_FIRST_LINE_SQL = """
SELECT path, regexp_replace(arg_min(line, line_no), '\r$', '') AS first_line FROM raw_lines GROUP BY path
"""


PARSE_LIBSVM_SQL = f"""
WITH s AS (SELECT line_id, regexp_split_to_array({_STRIP}, '[ \t]+') AS tok FROM raw_lines
           WHERE starts_with(path, 'ml/libsvm/')),
p AS (SELECT line_id, tok[1] AS lab, tok[2:] AS pairs FROM s),
q AS (SELECT line_id, lab, pairs,
             list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
             list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
      FROM p WHERE regexp_full_match(lab, '{_DEC}')
        AND coalesce(list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '0*[1-9][0-9]*:{_DEC}'))), true)),
g AS (SELECT * FROM q
      WHERE coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL)), true)
        AND (len(idx) <= 1 OR list_bool_and(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1]))))
SELECT line_id, CAST(lab AS DOUBLE) AS label, list_transform(idx, lambda i: i - 1) AS indices, vals AS "values",
       CAST(coalesce((SELECT max(list_max(idx)) FROM g), 0) AS INTEGER) AS width FROM g
"""
