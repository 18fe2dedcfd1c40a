"""Quality rules for texts, compiled into one Spark projection.

The measures of a text are built-in functions over its words and lines. A table of
thresholds says which ratios a good text may have; ``keep_rule`` turns the table
into a single Boolean column. Nothing runs outside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.batches import without

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the of and to in that is was for it with as on at by "
              "le la les de des et que est un une dans pour qui sur "
              "der die das und von zu mit den im ist auf ein eine "
              "el los las en del se por con una su y").split()

# measure, least and greatest value of a text that is kept (None: no limit), and
# the number of words from which the rule holds.
RULES: list[tuple[str, float | None, float | None, int]] = [
    ("chars_per_word", 1.5, 25.0, 0),
    ("symbols_per_word", None, 0.3, 0),
    ("marks_per_word", None, 0.9, 0),
    ("dup_line_share", None, 0.3, 0),
    ("stop_words", 1, None, 60),
]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that the text has twice or more."""
    def covered(places: Column) -> Column:
        # Windows in order of position: each adds the words behind the one before.
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            (at + WINDOW).alias("end"),
            (seen["total"] + at + WINDOW - F.greatest(at, seen["end"])).alias("total")), lambda seen: seen["total"])

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return let(placed, lambda p: covered(F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1),
            lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))))))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(
        windows(h), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeated(w))))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def measures(df: DataFrame) -> DataFrame:
    """``df`` with the columns ``MEASURES`` and the ratios that the rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = without(df, [*MEASURES, "_words"]).withColumn("_words", F.filter(F.split(text, WHITE), lambda w: w != ""))
    words = F.col("_words")
    return base.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "_marks": F.regexp_count(text, F.lit(r"[!?=;{}\[\]\\^~_]")),
        "_stops": F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_lines": F.size(lines),
        "n_repeat_words": repeated_words(words).cast("long"),
    })


def keep_rule(rules: list[tuple[str, float | None, float | None, int]] = RULES) -> Column:
    """The rule table as one condition over the measures."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratio = {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
             "marks_per_word": F.col("_marks") / words, "stop_words": F.col("_stops"),
             "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1))}
    kept = F.lit(True)
    for name, least, most, from_words in rules:
        fine = F.lit(True)
        if least is not None:
            fine = fine & (ratio[name] >= least)
        if most is not None:
            fine = fine & (ratio[name] <= most)
        kept = kept & (fine | (F.col("n_words") < from_words))
    return kept


def apply_rules(df: DataFrame, rules: list[tuple[str, float | None, float | None, int]] = RULES) -> DataFrame:
    """``df`` with the ``MEASURES``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated
    five-word windows. ``kept``: not failed, and every rule of the table holds. A null
    or empty text has no words and fails. Columns with a result's name are replaced."""
    measured = measures(without(df, ["base_failed", "kept"]))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keep_rule(rules))
            .drop("_words", "_marks", "_stops", "_lines"))
