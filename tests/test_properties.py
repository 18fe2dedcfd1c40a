"""Randomised comparisons with plain-Python versions: event-time parsing and
whole-word matching. Inputs are generated with a fixed seed and checked in one
Spark job each."""

import datetime as dt
import random

import regex
from pyspark.sql import functions as F

from skerry.functions.text import contains_whole_word
from skerry.functions.time import parse_iso_time
from tests.test_messages import py_time


def _time_texts(n, seed=7):
    rnd = random.Random(seed)

    def two(lo, hi):
        return f"{rnd.randint(lo, hi):02d}"

    out = []
    for _ in range(n):
        s = f"{rnd.randint(1990, 2030):04d}-{two(0, 13)}-{two(0, 32)}"
        if rnd.random() < 0.8:
            s += rnd.choice(["T", " ", "x", "_", "T", "T"]) + two(0, 25)
            if rnd.random() < 0.8:
                s += ":" + two(0, 61)
                if rnd.random() < 0.8:
                    s += ":" + two(0, 61)
                    if rnd.random() < 0.6:
                        s += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.choice([3, 6, 6, 2, 4])))
        if rnd.random() < 0.3:
            s += rnd.choice("+-") + two(0, 25) + ":" + two(0, 61)
        if rnd.random() < 0.5:
            s += "Z"
        if rnd.random() < 0.05:
            s = s.replace("-", "/", 1)
        if rnd.random() < 0.03:
            s += "ZZ"
        out.append(s)
    return out


def test_time_parser_matches_python(spark):
    texts = _time_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_iso_time(F.col("t")).alias("ts")).collect()}
    expected = {t: py_time(t) for t in texts}
    bad = [(t, got[t], expected[t]) for t in texts if got[t] != expected[t]]
    assert not bad, bad[:5]
    valid = sum(v is not None for v in expected.values())
    assert 0.2 * len(texts) < valid < 0.9 * len(texts)


WORD = regex.compile(r"[\p{L}\p{N}_]")


def py_whole_word(word, term, ignore_case):
    flags = regex.IGNORECASE | regex.UNICODE if ignore_case else 0
    pattern = rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(term)}(?![\p{{L}}\p{{N}}_])"
    return regex.search(pattern, word, flags) is not None


def _tokens(n, seed=11):
    rnd = random.Random(seed)
    pieces = ["Harbor", "harbor", "HARBOR", "Harbors", "x", "9", "_", "-", "'", "’", ",", ".", "é", "ß",
              "«", "»", " ", "😀", "old", "٣", "Ǆ"]
    return ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 4))) for _ in range(n)]


def test_whole_word_matches_python(spark):
    toks = _tokens(3000)
    df = spark.createDataFrame([(t,) for t in toks], "word string")
    rows = df.select("word", contains_whole_word(F.col("word"), "Harbor").alias("cs"),
                     contains_whole_word(F.col("word"), "Harbor", ignore_case=True).alias("ci")).collect()
    bad = [(r.word, r.cs, r.ci) for r in rows
           if r.cs != py_whole_word(r.word, "Harbor", False) or r.ci != py_whole_word(r.word, "Harbor", True)]
    assert not bad, bad[:5]
    assert any(r.cs for r in rows) and any(r.ci and not r.cs for r in rows)


def test_time_parser_known_values(spark):
    df = spark.createDataFrame([("2024-02-29T23:59:59.999Z",), ("2023-02-29",), ("2024-01-01T00:30-01:00",),
                                ("2024-01-01T10:00:60",)], "t string")
    got = [r.ts for r in df.select(parse_iso_time(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59, 999000), None, dt.datetime(2024, 1, 1, 1, 30), None]
