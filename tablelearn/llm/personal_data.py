"""Personal data and secrets: rule-based spans, and candidates chosen by boosted trees.

Four kinds have exact rules.  Beyond them, generators with a high recall propose
overlapping candidate spans, gradient-boosted trees judge each one by its format and
by the text before it, and a threshold calibrated on held-out candidates decides.
Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root

# Possessive quantifiers and look-behinds leave the matches as they are, but keep the
# search linear in texts with very long words.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]
LIST_SPANS = 200
GENERATORS = [
    r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]{0,40}+[0-9])[A-Za-z0-9_/+=-]{12,}+",
    r"(?<![A-Za-z0-9])(?=[A-Za-z]{0,40}+[0-9])[A-Za-z0-9]{10,}+",
    r"(?<=[=:][\"']|[=:]\x20[\"'])[^\s\"']{6,}+|(?<=[=:]|[=:]\x20)[^\s=:\"'][^\s=:]{5,}+",
]
ORDINARY = r"(?<![A-Za-z])[A-Za-z]{10,}+(?![A-Za-z])"
KNOWN_FORMATS = [r"^AKIA[0-9A-Z]{16}$", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{18,}$"]
#: What surrounds a value inside a span: a name with an equals sign, quotes and closing marks.
AROUND = r"^(?:[A-Za-z_-]+=)?[^A-Za-z0-9]*|[^A-Za-z0-9]+$"
NAMED_VALUE = r"^(?=.*[0-9])(?=.*[A-Za-z]).{8,}$"
PLAIN_WORD = r"^[A-Za-z]?[a-z'-]*$"
CUES = r"(?i)(?:password|passwd|secret|token|key|pwd)[^A-Za-z]{0,4}$"
ASSIGNED = "[=:][\x20\"']*$"
FEATURES = ["length", "digits", "upper", "lower", "marks", "switches", "hex", "cue", "assigned"]
SPAN = "struct<kind:int,start:int,stop:int,found:string>"


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches with their places, in code points, end exclusive.

    Splitting at the matches gives the gaps between them, so lengths add up to places.
    Matches are added to short lists that are joined at the end, since every addition
    copies its list.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    none = F.array().cast(f"array<{SPAN}>").alias("spans")

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["found"])
        span = F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), end.alias("stop"), pair["found"].alias("found")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(pairs: Column) -> Column:
        # The last gap has no match after it.
        firsts = F.filter(F.sequence(F.lit(1), F.size(pairs), F.lit(LIST_SPANS)), lambda first: first < F.size(pairs))

        def add_list(lists: Column, first: Column) -> Column:
            part = F.slice(pairs, first, F.least(F.lit(LIST_SPANS), F.size(pairs) - first))
            start = F.struct(F.element_at(lists, -1)["at"].alias("at"), none)
            return F.concat(lists, F.array(F.aggregate(part, start, add)))

        lists = F.aggregate(firsts, F.array(F.struct(F.lit(0).alias("at"), none)), add_list)
        return F.flatten(F.transform(lists, lambda part: part["spans"]))

    # As the argument of a function the pairs are computed once, not for every list.
    return F.transform(F.array(pairs), placed)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(span: Column) -> Column:
    digits = _digits(span["found"])
    count = F.length(digits)
    parts = F.split(span["found"], r"\.")
    in_range = F.forall(parts, lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(span["kind"] == 1, in_range)
        .when(span["kind"] == 2, F.when(count.between(16, 19), _passes_luhn(digits)).otherwise(False))
        .when(span["kind"] == 3, count.between(8, 15))
        .otherwise(True)
    )


def rule_spans(text: Column) -> Column:
    """The valid spans of the four exact kinds, by kind, then start."""
    needs = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    none = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(F.contains(text, F.lit(needs[k])) & text.rlike("[0-9@]"), spans(text, p, i)).otherwise(none)
        for i, (k, p) in enumerate(PATTERNS.items())
    ]
    return F.filter(F.concat(*found), _valid)


def _label(found: Column, context: Column, switches: Column) -> Column:
    """1 for a secret, 0 for ordinary text, null where format and context leave it open.

    Secrets have a known format, or are letters with digits assigned to a name such as
    password or token.  Open are other values of such names, except plain words after a
    colon, and long strings that switch between letters and digits.
    """
    bare = F.regexp_replace(found, AROUND, "")
    known = reduce(Column.__or__, (bare.rlike(p) for p in KNOWN_FORMATS))
    named = context.rlike(CUES) & context.rlike(ASSIGNED)
    prose = bare.rlike(PLAIN_WORD) & context.rlike(":[\x20\"']*$")
    is_open = (named & ~prose) | ((F.length(bare) >= 12) & (switches >= 3))
    return F.when(known | (named & bare.rlike(NAMED_VALUE)), 1.0).when(~is_open, 0.0)


def _candidates(rows: DataFrame, patterns: list[str]) -> DataFrame:
    """One row per proposed span with its format and context features, and its label."""
    proposed = F.array_distinct(F.concat(*(spans(F.col("text"), p, len(PATTERNS)) for p in patterns)))
    found, size = F.col("found"), F.length("found")

    def share(of: str) -> Column:
        return F.length(F.regexp_replace("found", f"[^{of}]", "")) / size

    before = F.substring(F.col("text"), F.greatest(F.col("start") - 15, F.lit(1)), F.least(F.col("start"), F.lit(16)))
    context = F.concat(before, F.regexp_extract(found, "^[A-Za-z_-]+=", 0))
    switches = F.size(F.regexp_extract_all(found, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"), F.lit(0)))
    return rows.select("*", F.inline(proposed)).select(
        "row",
        "start",
        "stop",
        "found",
        size.cast("double").alias("length"),
        share("0-9").alias("digits"),
        share("A-Z").alias("upper"),
        share("a-z").alias("lower"),
        (1 - share("A-Za-z0-9")).alias("marks"),
        switches.cast("double").alias("switches"),
        share("0-9A-Fa-f").alias("hex"),
        context.rlike(CUES).cast("double").alias("cue"),
        context.rlike(ASSIGNED).cast("double").alias("assigned"),
        _label(found, context, switches).alias("label"),
    )


def fit_judge(spans: DataFrame, words: DataFrame, per_class: int, precision: float = 0.98):
    """Boosted trees over candidate features, and the score from which they are trusted.

    ``spans`` holds the candidates of all texts.  Those labelled as secrets by format or
    context teach what to redact; ordinary ones and ``words`` teach what to leave; open
    ones teach nothing.  At most about ``per_class`` rows of each are drawn by a hash.  A
    fifth of the candidates is held out of the fit, and the threshold is the lowest score
    at which the precision on all of that fifth reaches ``precision``.  Returns None where
    one of the two classes is missing.
    """
    held_out = F.pmod(F.xxhash64("found"), F.lit(5)) == 0
    known = spans.where("label is not null")
    place, parts = F.pmod(F.xxhash64("found", "row", "start"), F.lit(1 << 30)), []
    for rows in (known.where("label = 1"), known.where("label = 0"), words.where("label = 0")):
        rows = rows.where(~held_out)
        parts.append((rows.count(), rows))
    if not parts[0][0] or not parts[1][0] + parts[2][0]:
        return None
    drawn = [rows.where(place < int((1 << 30) * min(1.0, per_class / max(1, n)))) for n, rows in parts]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = assembler.transform(reduce(DataFrame.unionByName, drawn)).select("features", "label").checkpoint()
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=5, cacheNodeIds=False).fit(sample)
    score = F.round(vector_to_array("probability")[1], 2)
    ranked = trees.transform(assembler.transform(known.where(held_out))).groupBy(score.alias("score"))
    table = ranked.agg(F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    threshold, hits, n = 0.5, 0.0, 0
    for r in table:
        hits, n = hits + r.hits, n + r.n
        if hits / n >= precision:
            threshold = r.score
    return trees, max(0.05, threshold - 0.005)


def find_personal_data(docs: DataFrame, training_docs: int = 4_000, per_class: int = 50_000) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: ``doc_id`` and ``found``, an array of (kind, start,
    stop, found) ordered by kind and start, places in code points, end exclusive.
    Kinds 0 to 3 follow the rules; kind 4 (secrets) holds the candidates that format or
    context shows to be secrets and the trees' choices, where they touch no rule-based
    span, the longest of those that overlap.  The trees learn from about ``per_class``
    candidates of each class at most, drawn from all texts, and from ordinary words of
    ``training_docs`` texts; without both classes only the former are found.  Null and empty
    texts have no spans; null ids and repeated rows are searched like any other row.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    assigned = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    possible = (text.rlike("[0-9]") & (text.rlike(GENERATORS[0]) | text.rlike(GENERATORS[1]))) | (
        assigned & text.rlike(GENERATORS[2])
    )
    rows = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.when(possible, F.col("text")).alias("text"), rule_spans(F.col("text")).alias("rules"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    to_judge = rows.where("text is not null").select("row", "text")
    spans_found = _candidates(to_judge, GENERATORS).checkpoint()
    some = to_judge.orderBy(F.xxhash64("row", "text"), "row").limit(training_docs)
    judge = fit_judge(spans_found, _candidates(some, [ORDINARY]).checkpoint(), per_class)
    is_secret = F.coalesce(F.col("label") == 1, F.lit(False))
    if judge is not None:
        trees, threshold = judge
        spans_found = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans_found))
        is_secret |= vector_to_array("probability")[1] >= threshold
    span = F.struct(F.lit(len(PATTERNS)).alias("kind"), "start", "stop", "found")
    chosen = spans_found.where(is_secret).groupBy("row").agg(F.collect_list(span).alias("chosen"))
    by_length = F.array_sort("chosen", lambda a, b: (b["stop"] - b["start"]) - (a["stop"] - a["start"]))

    def add(done: Column, new: Column) -> Column:
        meets = F.exists(done, lambda s: (s["start"] < new["stop"]) & (new["start"] < s["stop"]))
        return F.when(meets, done).otherwise(F.concat(done, F.array(new)))

    merged = F.when(F.col("chosen").isNull(), F.col("rules")).otherwise(
        F.array_sort(F.aggregate(by_length, F.col("rules"), add))
    )
    return rows.drop("text").join(chosen, "row", "left").select("doc_id", merged.alias("found"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def of_kind(i: int) -> Column:
        return F.filter("found", lambda s: s["kind"] == i)

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        places = F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))
        )
        return F.array_join(places, ",")

    rules = F.filter("found", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *(F.size(of_kind(i)).cast("long").alias(f"n_{k}") for i, k in enumerate(PATTERNS)),
        F.sha2(listed(rules), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(of_kind(len(PATTERNS))).cast("long").alias("n_secret"),
    )
