import random

import pytest

SCHEMA = "doc_id long, text string, score double, row long, n string, key int"


def made_up_rows() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, blanks, nulls, a long one."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 90))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=25))
    texts += [t.upper() for t in texts[:3]] + [t.replace(" ", "\n") for t in texts[3:6]]
    texts += [f"{t} {passage} {t}" for t in texts[6:12]] + [t + " zz" for t in texts[12:18]]
    texts += [None, "", " \t\n", "a", "aaaaaaaaaa" * 30, "ab" * 200, "x" * 49, "y" * 50, "y" * 50]
    texts += [" ".join(draw.choices(words, k=12_000)), "it's <|endoftext|> Ünï—,code! 12.5 ok\x00"]
    rows = [(i, t, 0.5, None, "x", 1) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark, rows):
    """Repeated rows, and rows without an id."""
    return spark.createDataFrame(rows[:5] + rows[:5] + [(None, *rows[6][1:]), (None, None, None, None, None, None)], SCHEMA)
