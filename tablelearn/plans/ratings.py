"""Jobs over the ratings event table and the item catalogue.

A rating row is valid when its rating is present and on the 1..5 scale.  The
ratings table is skewed (one item holds about a tenth of all rows, a test
account rates in every period), so lists are built from pre-aggregated
counts, window jobs split users into UTC-day chunks, and catalogue lookups
broadcast the catalogue only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.checks import strip_space, valid_rating
from tablelearn.functions.timeparts import utc_micros, utc_month
from tablelearn.operators.intervals import present_by_month
from tablelearn.operators.keyed import (
    SPREAD, cogroup, combine_by_key, group_values, latest_per_key, reduce_by_key, two_level_aggregate,
)
from tablelearn.operators.rows import known_before, pair_with_previous, positions_by_sort, top_k
from tablelearn.operators.sampling import bernoulli_sample, stored_row_key, take_from_files
from tablelearn.operators.similarity import column_products, scaled_cells
from tablelearn.operators.stats import Z_99
from tablelearn.session import checkpoint_root
from tablelearn.sources.tables import read_table, read_table_with_position

RATING_COLS = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
SAMPLE_SEED = 0
TAKE_SEED = 42


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(*RATING_COLS)


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings(spark, data_dir).where(valid_rating("rating"))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_catalog")


def normalised_genre(c="genre"):
    """Trimmed, lower-case genre; null or empty becomes 'unknown'."""
    g = F.lower(strip_space(F.col(c)))
    return F.when(g.isNull() | (g == ""), F.lit("unknown")).otherwise(g)


# ---------------------------------------------------------------- gathering

def items_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, every rated item id (repeats kept, any rating), ascending."""
    return group_values(ratings(spark, data_dir), ["user_id"], "item_id", out="items", count_col="n")


ITEMS_BY_USER_SQL = """
SELECT user_id, list(item_id ORDER BY item_id) AS items, count(*) AS n
FROM ratings GROUP BY user_id
"""


def rating_totals_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each user's valid ratings."""
    return reduce_by_key(valid_ratings(spark, data_dir), ["user_id"], "rating", "total")


RATING_TOTALS_BY_USER_SQL = """
SELECT user_id, sum(rating) AS total FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY user_id
"""


def monthly_max_sum_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: the best valid rating of each UTC month (at least 0), summed."""
    return two_level_aggregate(
        valid_ratings(spark, data_dir), ["item_id"], utc_month("rated_at"), "rating",
        zero=0.0, out="value", buckets_col="months",
    )


MONTHLY_MAX_SUM_BY_ITEM_SQL = """
WITH m AS (
  SELECT item_id, date_trunc('month', rated_at AT TIME ZONE 'UTC') AS month,
         greatest(0.0, max(rating)) AS best
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
  GROUP BY item_id, month)
SELECT item_id, sum(best) AS value, count(*) AS months FROM m GROUP BY item_id
"""


def rating_mean_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: sum, count and mean of valid ratings (partial sums absorb the hot item)."""
    return valid_ratings(spark, data_dir).groupBy("item_id").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")
    )


RATING_MEAN_BY_ITEM_SQL = """
SELECT item_id, sum(rating) AS total, count(*) AS n, avg(rating) AS mean FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id
"""


def global_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table totals, computed as per-month partials and one final sum."""
    ok = valid_rating("rating")
    per_month = ratings(spark, data_dir).groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, 1)).alias("valid"),
        F.sum(F.when(ok, F.col("rating"))).alias("total"),
        F.max(F.when(ok, F.col("rating"))).alias("best"),
    )
    totals = per_month.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.greatest(F.lit(0.0), F.col("best"))), F.lit(0.0)).alias("monthly_max_total"),
    )
    return totals.select(
        "n_rows", "n_valid", "total",
        F.when(F.col("n_valid") > 0, F.col("total") / F.col("n_valid")).alias("mean"),
        "monthly_max_total",
    )


GLOBAL_RATING_SUMMARY_SQL = """
WITH v AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
m AS (SELECT date_trunc('month', rated_at AT TIME ZONE 'UTC') AS month, greatest(0.0, max(rating)) AS best
      FROM v GROUP BY month)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM v) AS n_valid,
       (SELECT coalesce(sum(rating), 0.0) FROM v) AS total,
       (SELECT avg(rating) FROM v) AS mean,
       (SELECT coalesce(sum(best), 0.0) FROM m) AS monthly_max_total
"""


def udaf_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item count, extremes, mean and population variance from a mergeable user aggregate."""
    return combine_by_key(valid_ratings(spark, data_dir), ["item_id"], "rating", SPREAD)


UDAF_RATING_SPREAD_SQL = """
SELECT item_id, count(*) AS n, min(rating) AS min, max(rating) AS max, avg(rating) AS mean,
       var_pop(rating) AS variance
FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id
"""


# ------------------------------------------------------------ order-dependent

def consecutive_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid rating with the same user's previous valid rating in time."""
    order = ["rated_at", "loaded_at", "item_id", "rating"]
    paired = pair_with_previous(
        valid_ratings(spark, data_dir), "user_id", "rated_at", order, ["item_id", "rating"]
    )
    return paired.where(F.col("seq") > 1).select(
        "user_id", "seq", "prev_item_id", "item_id", "prev_rating", "rating", "rated_at"
    )


CONSECUTIVE_RATING_PAIRS_SQL = """
WITH v AS (
  SELECT user_id, item_id, rating, rated_at,
         row_number() OVER w AS seq,
         lag(item_id) OVER w AS prev_item_id, lag(rating) OVER w AS prev_rating
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
  WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, loaded_at, item_id, rating))
SELECT user_id, seq, prev_item_id, item_id, prev_rating, rating, rated_at FROM v WHERE seq > 1
"""


def ratings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its 0-based position in (item, user, time, rating) order."""
    order = [F.col("item_id").asc(), F.col("user_id").asc(), F.col("rated_at").asc(),
             F.col("loaded_at").asc(), F.col("rating").asc_nulls_first()]
    return positions_by_sort(ratings(spark, data_dir), order, "position").select("position", *RATING_COLS)


RATINGS_SORTED_SQL = """
SELECT (row_number() OVER (ORDER BY item_id, user_id, rated_at, loaded_at, rating NULLS FIRST) - 1) AS position,
       user_id, item_id, rating, rated_at, loaded_at FROM ratings
"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows to arrive (by loaded_at), with position 0..9."""
    order = [F.col("loaded_at").asc(), F.col("user_id").asc(), F.col("item_id").asc(),
             F.col("rated_at").asc(), F.col("rating").asc_nulls_first()]
    top = top_k(ratings(spark, data_dir), 10, order, "rank")
    return top.select((F.col("rank") - 1).cast("int").alias("position"), *RATING_COLS)


FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at, user_id, item_id, rated_at, rating NULLS FIRST) - 1 AS INTEGER)
       AS position, user_id, item_id, rating, rated_at, loaded_at
FROM ratings ORDER BY loaded_at, user_id, item_id, rated_at, rating NULLS FIRST LIMIT 10
"""


def top_items_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 items with the most valid ratings, ranked 1..100."""
    counts = valid_ratings(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, 100, [F.col("n").desc(), F.col("item_id").asc()], "rank")
    return top.select("rank", "item_id", "n")


TOP_ITEMS_BY_COUNT_SQL = """
WITH c AS (SELECT item_id, count(*) AS n FROM ratings
           WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM c ORDER BY n DESC, item_id LIMIT 100
"""


# ------------------------------------------------------------ current values

def merge_current(events: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert rating events into a current table keyed by (user_id, item_id).

    Only valid events enter.  The kept value per pair is the greatest
    (rated_at, loaded_at, rating); ``n_events`` adds up.  The merge is
    associative and commutative, so batch order never changes pair values.
    """
    fresh = latest_per_key(
        events.where(valid_rating("rating")), ["user_id", "item_id"],
        ["rated_at", "loaded_at", "rating"], [], count_col="n_events",
    )
    if current is not None:
        both = current.select(*fresh.columns).unionByName(fresh)
        fresh = both.groupBy("user_id", "item_id").agg(
            F.max(F.struct("rated_at", "loaded_at", "rating")).alias("_v"),
            F.sum("n_events").alias("n_events"),
        ).select("user_id", "item_id", "_v.rated_at", "_v.loaded_at", "_v.rating", "n_events")
    return fresh.select("user_id", "item_id", "rating", "rated_at", "loaded_at",
                        F.col("n_events").cast("bigint").alias("n_events"))


def current_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings table after merging every rating event."""
    return merge_current(ratings(spark, data_dir))


CURRENT_RATINGS_UPSERT_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS r,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT user_id, item_id, rating, rated_at, loaded_at, n_events FROM v WHERE r = 1
"""


def upsert_current_ratings(spark: SparkSession, events: DataFrame, table_dir: str) -> dict:
    """Merge ``events`` into the current-ratings table stored under ``table_dir``.

    Each merge writes a new numbered version folder and then a small commit
    file naming it, so a stop mid-write leaves the previous version current
    and a rerun of the same merge starts from it again.  Returns the new
    version number and the number of rejected (invalid) events.
    """
    from tablelearn.sources.versions import commit_version, latest_version

    version = latest_version(spark, table_dir)
    current = spark.read.parquet(f"{table_dir}/v{version}") if version is not None else None
    merged = merge_current(events, current)
    new_version = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/v{new_version}")
    commit_version(spark, table_dir, new_version)
    rejected = events.where(~valid_rating("rating")).count()
    return {"version": new_version, "rejected": rejected}


# ------------------------------------------------------------------ filters

def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with a present rating on the 1..5 scale, unchanged."""
    return valid_ratings(spark, data_dir)


CLEAN_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, loaded_at FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
"""


def centre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid rating minus its user's mean valid rating."""
    v = valid_ratings(spark, data_dir)
    means = v.groupBy("user_id").agg(F.avg("rating").alias("_mean"))
    return v.join(means, "user_id").select(
        "user_id", "item_id", "rated_at", "rating", (F.col("rating") - F.col("_mean")).alias("centred")
    )


CENTRE_RATINGS_SQL = """
SELECT user_id, item_id, rated_at, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS centred
FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
"""


def _uniform_sql(key: str, seed: int) -> str:
    return f"((('0x' || substr(md5('{seed}:' || {key}), 1, 8))::UBIGINT + 0.5) / 4294967296.0)"


def positioned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with the identity of each stored row (file name, row index)."""
    return read_table_with_position(spark, data_dir, "ratings").select(*RATING_COLS, "_file", "_row")


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of about 10% of rating rows, copies drawn independently.

    Each stored row is drawn by a keyed uniform of its file and row index, so
    the sample is one filtered scan with no shuffle, and re-runs give the same
    rows under any partitioning.
    """
    rows = positioned_ratings(spark, data_dir).withColumn("_key", stored_row_key())
    return bernoulli_sample(rows, 0.1, SAMPLE_SEED, key="_key").select(*RATING_COLS)


# The reference SQL numbers rows in stored order, as a single-file table scan keeps it.
SAMPLE_RATINGS_SQL = f"""
WITH k AS (SELECT *, 'ratings.parquet:' || (row_number() OVER () - 1)::VARCHAR AS row_key FROM ratings)
SELECT user_id, item_id, rating, rated_at, loaded_at FROM k
WHERE {_uniform_sql('row_key', SAMPLE_SEED)} < 0.1
"""


def take_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 1000 uniform draws of rating rows, with replacement."""
    drawn = take_from_files(positioned_ratings(spark, data_dir), 1000, TAKE_SEED, "draw")
    return drawn.select("draw", *RATING_COLS)


TAKE_SAMPLE_SQL = f"""
WITH num AS (SELECT *, row_number() OVER () - 1 AS row_no FROM ratings),
n AS (SELECT count(*) AS n FROM ratings),
d AS (SELECT CAST(i AS INTEGER) AS draw, CAST(floor({_uniform_sql('i::VARCHAR', TAKE_SEED)} * n.n) AS BIGINT) AS row_no
      FROM range(1000) t(i), n)
SELECT draw, user_id, item_id, rating, rated_at, loaded_at FROM d JOIN num USING (row_no)
"""


def ratings_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of rating rows with catalogue title and genre."""
    cat = catalogue(spark, data_dir).select("item_id", "title", "genre")
    return ratings(spark, data_dir).join(cat, "item_id").select(
        "user_id", "item_id", "rating", "rated_at", "title", "genre"
    )


RATINGS_WITH_CATALOG_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.rated_at, c.title, c.genre
FROM ratings r JOIN item_catalog c ON r.item_id = c.item_id
"""


def cogroup_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item on either side: its non-null rating values (sorted) and its titles."""
    r = ratings(spark, data_dir).select("item_id", "rating")
    return cogroup(r, catalogue(spark, data_dir), "item_id", "rating", "title", "ratings", "titles")


COGROUP_ITEMS_SQL = """
WITH r AS (SELECT item_id, list(rating ORDER BY rating) AS ratings FROM ratings
           WHERE rating IS NOT NULL GROUP BY item_id),
     c AS (SELECT item_id, list(title ORDER BY title) AS titles FROM item_catalog GROUP BY item_id),
     k AS (SELECT item_id FROM ratings UNION SELECT item_id FROM item_catalog)
SELECT k.item_id, coalesce(r.ratings, []::DOUBLE[]) AS ratings, coalesce(c.titles, []::VARCHAR[]) AS titles
FROM k LEFT JOIN r ON k.item_id = r.item_id LEFT JOIN c ON k.item_id = c.item_id
"""


H2_START = utc_micros(2026, 7, 1)


def users_active_both_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a row before 2026-07-01 UTC and a row from then on."""
    t = F.unix_micros("rated_at")
    return (
        ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
        .where((F.col("_first") < H2_START) & (F.col("_last") >= H2_START))
        .select("user_id")
    )


USERS_ACTIVE_BOTH_HALVES_SQL = """
SELECT user_id FROM ratings WHERE rated_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
INTERSECT
SELECT user_id FROM ratings WHERE rated_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows whose item is missing from the catalogue (every copy kept)."""
    cat = catalogue(spark, data_dir).select("item_id")
    return ratings(spark, data_dir).join(cat, "item_id", "left_anti").select(*RATING_COLS)


ORPHAN_RATINGS_SQL = """
SELECT * FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM item_catalog c WHERE c.item_id = r.item_id)
"""


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with exact repeats removed (nulls compare equal)."""
    return ratings(spark, data_dir).distinct()


DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM ratings"


# ------------------------------------------------------------------ reports

def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised genre: valid ratings (repeats once), items, mean and five-star share."""
    v = valid_ratings(spark, data_dir).distinct()
    cat = catalogue(spark, data_dir).select("item_id", normalised_genre().alias("genre"))
    j = v.join(cat, "item_id")
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("item_id").alias("items"),
        F.avg("rating").alias("mean"),
        F.avg((F.col("rating") == 5.0).cast("double")).alias("five_share"),
    )


GENRE_SQL = ("CASE WHEN lower(trim(genre, ' \t\r\n')) IS NULL OR lower(trim(genre, ' \t\r\n')) = '' "
              "THEN 'unknown' ELSE lower(trim(genre, ' \t\r\n')) END")

GENRE_RATING_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
c AS (SELECT item_id, {GENRE_SQL} AS genre FROM item_catalog)
SELECT genre, count(*) AS n, count(DISTINCT v.item_id) AS items, avg(rating) AS mean,
       avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS five_share
FROM v JOIN c ON v.item_id = c.item_id GROUP BY genre
"""


def baseline_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each valid rating by its item's mean.

    The squared error around an item's mean is n_i times its population
    variance, so one per-item aggregate gives the answer without joining the
    means back to the (skewed) rows.
    """
    per_item = valid_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.var_pop("rating").alias("_var")
    )
    total = per_item.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.col("_var") * F.col("_n")).alias("_sse"),
    )
    mse = F.when(F.col("n") > 0, F.col("_sse") / F.col("n"))
    return total.select("n", mse.alias("mse"), F.sqrt(mse).alias("rmse"))


BASELINE_RATING_ERROR_SQL = """
WITH v AS (SELECT rating, avg(rating) OVER (PARTITION BY item_id) AS p FROM ratings
           WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT count(*) AS n, avg((p - rating) * (p - rating)) AS mse, sqrt(avg((p - rating) * (p - rating))) AS rmse FROM v
"""


def approx_distinct_raters_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the number of distinct users with a valid rating.

    Counted exactly with a two-phase distinct aggregate: (item, user) pairs
    are de-duplicated map-side and shuffled by pair, so a hot item's users
    spread over every partition.  Spark's HyperLogLog++ keeps a dense sketch
    of about 12 KB per item and partition, which costs more than the pairs
    when most items are small, and it is not exact for small counts.
    """
    v = valid_ratings(spark, data_dir).select("item_id", "user_id")
    return v.groupBy("item_id").agg(F.countDistinct("user_id").alias("raters"))


APPROX_DISTINCT_RATERS_BY_ITEM_SQL = """
SELECT item_id, count(DISTINCT user_id) AS raters FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY item_id
"""
def approx_rating_percentiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised genre, approximate median and 90th percentile of valid ratings.

    ``percentile_approx`` with accuracy 10000 keeps the rank error below
    n / 10000 using a mergeable quantile sketch per genre.
    """
    cat = catalogue(spark, data_dir).select("item_id", normalised_genre().alias("genre"))
    j = valid_ratings(spark, data_dir).join(cat, "item_id")
    g = j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.5, 0.9], 10000).alias("_p"),
    )
    return g.select("genre", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


# ---------------------------------------------------------------- similar items

SIMILARITY_THRESHOLD = 0.5


def rating_matrix_column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items are rated alike: cosine of their columns in the user-by-item matrix.

    A cell is the user's latest valid rating of the item.  Every two items with a common
    user get the exact ``cosine`` and an ``estimate`` from a seeded sample of the cells.
    """
    checkpoint_root(spark)
    # Lengths, chunks and both sides of the pairing read the cells, so they are merged once.
    cells = merge_current(ratings(spark, data_dir)).select("user_id", "item_id", "rating").checkpoint()
    scaled = scaled_cells(cells, "user_id", "item_id", "rating", SIMILARITY_THRESHOLD)
    pairs = column_products(scaled, "user_id", "item_id", ["exact", "sampled"])
    return pairs.select(
        F.col("item_id_a").alias("item_a"), F.col("item_id_b").alias("item_b"),
        F.col("exact").alias("cosine"), F.col("sampled").alias("estimate"),
    )


RATING_MATRIX_COLUMN_SIMILARITIES_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS r
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5),
cells AS (SELECT user_id, item_id, rating FROM v WHERE r = 1),
cols AS (SELECT item_id, max(rating) AS most, sqrt(sum(rating * rating)) AS norm FROM cells GROUP BY item_id),
g AS (SELECT sqrt(greatest(10.0 * ln(count(*)) / {SIMILARITY_THRESHOLD}, pow({Z_99} / 0.2, 2))) AS root FROM cols),
scaled AS (
  SELECT user_id, item_id, rating / norm AS x,
         CASE WHEN (('0x' || substr(md5('7:' || user_id || ':' || item_id), 1, 8))::UBIGINT + 0.5) / 4294967296.0
                   < root / (norm / most)
              THEN rating / most / least(root, norm / most) ELSE 0.0 END AS y
  FROM cells JOIN cols USING (item_id) CROSS JOIN g)
SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.x * b.x) AS cosine, sum(a.y * b.y) AS estimate
FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
"""


def user_base_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per month, each one present from the month of the first rating to that of the last."""
    months = ratings(spark, data_dir).select("user_id", utc_month("rated_at").alias("month")).distinct()
    spans = months.groupBy("user_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    active = months.groupBy("month").agg(F.count("*").alias("active"))
    base = present_by_month(spans, "first", "last").join(active, "month", "left")
    return base.select(
        "month", F.col("present").alias("users"), F.col("started").alias("joined"), F.col("ended").alias("last_seen"),
        F.coalesce("active", F.lit(0)).alias("active"))


USER_BASE_BY_MONTH_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings),
s AS (SELECT user_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY user_id),
p AS (SELECT user_id, lo, hi, CAST(t.month AS DATE) AS month FROM s, generate_series(lo, hi, INTERVAL 1 MONTH) t(month))
SELECT p.month, count(*) AS users, count(*) FILTER (lo = p.month) AS joined, count(*) FILTER (hi = p.month) AS last_seen,
       count(m.user_id) AS active
FROM p LEFT JOIN m ON m.user_id = p.user_id AND m.month = p.month GROUP BY p.month
"""


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid rating with what was known about its user and item when it was given.

    A rating is known from its arrival on, so late rows don't leak into earlier examples.
    """
    rows, known = valid_ratings(spark, data_dir), ("rated_at", "loaded_at", "rating")
    by_user = known_before(rows, rows, "user_id", *known, "user", copies=True)
    return known_before(by_user, rows, "item_id", *known, "item")


RATING_HISTORY_FEATURES_SQL = """
WITH v AS (SELECT row_number() OVER () AS r, * FROM (
  SELECT DISTINCT user_id, item_id, rating, rated_at, loaded_at FROM ratings WHERE rating BETWEEN 1 AND 5)),
u AS (SELECT a.r, count(*) AS n, avg(b.rating) AS mean FROM v a
      JOIN v b ON a.user_id = b.user_id AND b.loaded_at < a.rated_at AND a.r <> b.r GROUP BY a.r),
i AS (SELECT a.r, count(*) AS n, avg(b.rating) AS mean FROM v a
      JOIN v b ON a.item_id = b.item_id AND b.loaded_at < a.rated_at AND a.r <> b.r GROUP BY a.r)
SELECT user_id, item_id, rating, rated_at, loaded_at, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(i.n, 0) AS item_n, i.mean AS item_mean
FROM v LEFT JOIN u USING (r) LEFT JOIN i USING (r)
"""
