"""Text-line parsers on made-up lines, including malformed ones."""

from tablelearn.sources import text_lines as tl


def _lines(spark, path, texts):
    rows = [(i, path, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, path string, line_no long, line string")


def _reasons(parsed):
    return {r["line_id"]: r["reason"] for r in parsed.quarantine.collect()}


def test_rating_lines(spark):
    # Made-up rating lines; several are deliberately malformed.
    texts = ["1,2,3", " 4,5,2.5\r", "", "# note", "1,2", "1,2,3,4", "1, 2,3", "1,2,NaN", "l,2,3",
             "99999999999999999999,1,1", "-3,7,.5", "1,2,1e3", "1,,3"]
    p = tl.parse_ratings(_lines(spark, "ml/ratings/a.csv", texts))
    good = {r["line_id"]: (r["user_id"], r["item_id"], r["rating"]) for r in p.good.collect()}
    assert good == {0: (1, 2, 3.0), 1: (4, 5, 2.5), 10: (-3, 7, 0.5)}
    reasons = _reasons(p)
    assert reasons[2] == "blank" and reasons[3] == "comment" and reasons[4] == "field_count"
    assert reasons[9] == "integer_overflow" and reasons[7] == "bad_number"
    assert set(good) | set(reasons) == set(range(len(texts))) and not set(good) & set(reasons)


def test_labeled_points(spark):
    # Made-up lines; all but two are deliberately malformed.
    texts = ["1.5,1 2 3 4 5 6 7 8", "1.5,1 2 3", "1.5 1 2 3 4 5 6 7 8", "x,1 2 3 4 5 6 7 8", "2,1  2 3 4 5 6 7 8"]
    p = tl.parse_labeled_points(_lines(spark, "ml/points/a.data", texts))
    good = {r["line_id"]: (r["label"], r["features"]) for r in p.good.collect()}
    assert good == {0: (1.5, [1.0, 2, 3, 4, 5, 6, 7, 8]), 4: (2.0, [1.0, 2, 3, 4, 5, 6, 7, 8])}


def test_libsvm(spark):
    # Made-up sparse lines, some deliberately malformed.
    texts = ["1 3:0.5 10:1", "0", "1 10:1 3:0.5", "1 0:1", "1 3:x", "1 3:1 3:2"]
    p = tl.parse_libsvm(_lines(spark, "ml/libsvm/a.txt", texts))
    good = {r["line_id"]: (r["label"], r["indices"], r["values"]) for r in p.good.collect()}
    assert good == {0: (1.0, [2, 9], [0.5, 1.0]), 1: (0.0, [], [])}
    assert _reasons(p)[2] == "not_ascending"


def test_dense_and_weighted_and_baskets(spark):
    # Made-up lines, some deliberately malformed.
    d = tl.parse_dense_vectors(_lines(spark, "ml/kmeans/a.txt", ["0 0.1\t2", "1 2", "1 2 3 4", "a b c"]),
                               {"ml/kmeans/": 3})
    assert [r["features"] for r in d.good.collect()] == [[0.0, 0.1, 2.0]]
    w = tl.parse_weighted_points(_lines(spark, "ml/isotonic/a.csv", ["0.5,0.25", "0.5, 0.25", "1,2,3"]))
    assert [(r["label"], r["feature"], r["weight"]) for r in w.good.collect()] == [(0.5, 0.25, 1.0)]
    b = tl.parse_baskets(_lines(spark, "ml/baskets/a.txt", ["a b  a", "", "#x", " c\t"]))
    assert sorted((r["line_id"], r["items"]) for r in b.good.collect()) == [(0, ["a", "b", "a"]), (3, ["c"])]


def test_numbers_too_large_for_a_double_are_set_aside(spark):
    # Made-up lines, each with one number of 400 digits.
    big = "9" * 400
    cases = {
        f"1,2,{big}": tl.parse_ratings, f"{big},1 2": lambda d: tl.parse_labeled_points(d, 2), f"1 3:{big}": tl.parse_libsvm,
        f"1,{big}": tl.parse_weighted_points, f"1 {big}": lambda d: tl.parse_dense_vectors(d, {"": 2}),
    }
    for text, parse in cases.items():
        parsed = parse(spark.createDataFrame([(1, "a", 1, text)], "line_id long, path string, line_no long, line string"))
        assert parsed.good.count() == 0 and [r.reason for r in parsed.quarantine.collect()] == ["number_overflow"]
