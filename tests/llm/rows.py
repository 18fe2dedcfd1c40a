"""Small made-up documents, odd ones included, for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, n_lines long, toxic string, Spans int"
WORDS = "the of and river stone lamp garden window quiet morning paper blue letter under bridge walks slowly home".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("" if draw.random() < 0.9 else f"{draw.randint(0, 99)}.") for _ in range(words))


def documents() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, blanks and one long text. The personal
    data and the insults are invented for the test."""
    base = prose(1, 120)
    texts = [None, "", " \n\t", "one", base, base, base.upper(), base + " and two more", prose(2, 30_000),
             "a@b.example, +1 (555) 010-9999 and 4111 1111 1111 1111 at 10.0.0.255 or 10.0.0.256", "xy   漢字 😀"]
    texts += [f"Read the terms\n{prose(i, 60)}\n READ THE TERMS " for i in range(10, 22)]
    rows = [(i, t, None if i % 3 else "en", 7, "own", 1) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[0]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
