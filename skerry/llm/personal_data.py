"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

Loose patterns propose candidate spans, which may overlap. Gradient-boosted trees
judge each by its format and the words before it, and a calibrated threshold selects.
There are no labels for personal data, so a rule gives weak ones. Texts seldom hold all
the ways to write a number, an address or a secret; the trees also see the sampled texts
with theirs written in other ways.
The trees are fitted by MLlib and compiled into a column expression, so that finding
and redacting is one projection of built-in functions over the texts."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.batches import without
from skerry.llm.quality_rules import let

# Formats in the order in which spans with the same start are listed. Possessive
# repeats match the same text as greedy ones here and need no stack on long runs. If a
# run of characters doesn't start a match, its later characters don't either: patterns
# begin at the start of a run or after a match, which keeps them linear on long words.
RUN_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
FORMATS = {
    "email": RUN_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidates: values that are assigned to a name, spelled-out addresses, digit runs.
GENERATORS = {
    "secret": r"(?<=[=:][\x20\x22\x27]{0,3})[A-Za-z0-9+/_-]{8,}+",
    # The first way to go on after the site's name stops at the end of a sentence.
    "contact": RUN_START + r"[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
               r"(?:(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++|(?:\x20?\.\x20?[A-Za-z0-9-]++)++)",
    "number": r"(?:\G|(?<![0-9(]))[0-9(][0-9().\x20/-]{5,}[0-9]",
}
GUARDS = {"email": "@", "ip": ".", "phone": "+", "secret": r"[=:]", "contact": r"@|\(at\)|\[at\]"}
KINDS = [*FORMATS, *GENERATORS]
# Marks around matches: private characters that no pattern matches.
OPEN, CLOSE, OTHER = "\ue000", "\ue001", "\ue002"
FEATURES = ["digits", "letters", "others", "luhn", "at_sign", "plus", "dots", "named_secret", "named_phone", "date", "spelled_address"]
# A word for a phone at the end of the text before a number, and dates, which are none.
PHONE_WORD = (r"\b(?:tel|(?:tele)?phone|t[eé]l[eé]phone|telefon|tel[eé]fono|call|fax|cell|mobile?|m[oó]vil|handy)(?:nummer)?\b[^a-z0-9]*"
              r"(?:(?:no|nr|number|us|me|now|at|on|is)\b[^a-z0-9]*){0,3}$")
DATE = r"^(?:[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4})(?![0-9])"
SPAN = "array<struct<start:int,kind:int,end:int>>"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits, every second from the right doubled, sum to a multiple of ten."""
    # Values without digits give an empty string here, which counts as nothing.
    ordered = F.transform(F.split(F.reverse(digits_of(value)), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(ordered, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    size = F.length(digits_of(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: let(
            F.regexp_replace(part, "^0+", ""), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))
    if kind == "card":
        return F.when(size.between(12, 19), passes_luhn(value)).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """``start, kind, end, value, before`` of the pattern's leftmost matches, in code points."""
    def placed(parts: Column) -> Column:
        # Parts alternate between text outside of matches and matches.
        return let(F.transform(parts, lambda p: F.char_length(p)), lambda sizes: F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: let(
                F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda total, n: total + n), lambda start: F.struct(
                    start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.get(sizes, i)).alias("end"),
                    F.get(parts, i).alias("value"), F.right(F.get(parts, i - 1), F.lit(24)).alias("before")))))

    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,before:string>>")
    found = let(F.split(F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}"), f"[{OPEN}{CLOSE}]"),
                lambda parts: F.when(F.size(parts) > 2, placed(parts)).otherwise(empty))
    guard = GUARDS.get(kind)
    if guard is None:
        return found
    return F.when(F.contains(text, F.lit(guard)) if len(guard) == 1 else text.rlike(guard), found).otherwise(empty)


def valid_matches(text: Column, kind: str, pattern: str) -> Column:
    return F.filter(matches(text, kind, pattern), lambda m: is_valid(kind, m["value"]))


def is_named_phone(found: Column) -> Column:
    """Whether a run of 7 to 15 digits follows a word such as ``phone``."""
    return ((found["kind"] == KINDS.index("number")) & F.length(digits_of(found["value"])).between(7, 15)
            & F.lower(found["before"]).rlike(PHONE_WORD) & ~found["value"].rlike(DATE))


def is_spelled_address(value: Column) -> Column:
    """Whether the value is an email address once its signs are put in for their names."""
    signs = F.regexp_replace(F.regexp_replace(value, r"\x20?(?:@|\(at\)|\[at\])\x20?", "@"), r"\x20?(?:\(dot\)|\[dot\])\x20?", ".")
    return F.when(value.rlike(GUARDS["contact"]), signs.rlike(f"^(?:{FORMATS['email']})$")).otherwise(False)


def features(found: Column) -> list[Column]:
    """``FEATURES`` of a match: its format and the words before it."""
    value, before = found["value"], F.lower(found["before"])
    number = [F.length(digits_of(value)), F.length(F.regexp_replace(value, "[^A-Za-z]", "")), F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")),
              passes_luhn(value), value.rlike(r"@|\(at\)|\[at\]"), F.startswith(value, F.lit("+")) | F.endswith(before, F.lit("+")),
              F.length(F.regexp_replace(value, r"[^.]", "")), before.rlike(r"token|passw|pwd|secret|key"), before.rlike(PHONE_WORD),
              value.rlike(DATE), is_spelled_address(value)]
    return [n.cast("double") for n in number]


def known_format(found: Column) -> Column:
    """The weak label that trees are fitted to: a valid fixed format, an address that is
    spelled out, a number after a word for a phone, or a long mixed value that is assigned
    to a name such as ``password``."""
    value = found["value"]
    formats = [is_spelled_address(value), is_named_phone(found), value.rlike(f"^(?:{FORMATS['ip']})$") & is_valid("ip", value), is_valid("card", value),
               F.endswith(found["before"], F.lit("+")) & is_valid("phone", value),
               F.lower(found["before"]).rlike(r"token|passw|pwd|secret|key") & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.length(value) >= 12)]
    return reduce(lambda a, b: a | b, formats)


def tree_value(node, values: list[Column]) -> Column:
    """A fitted tree as nested conditions over the feature columns."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= float(split.threshold()), tree_value(node.leftChild(), values)).otherwise(
        tree_value(node.rightChild(), values))


class SpanModel:
    """Boosted trees over ``FEATURES`` and the score from which a span is selected."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, values: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, [tree_value(t, values) * float(w) for t, w in zip(self.trees, self.weights)], F.lit(0.0))


def plain(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), OPEN + CLOSE, OTHER + OTHER)


# Other ways to write what texts hold, and values that only look alike.
PHONE = r"\+[0-9]{1,3}\x20?\(?([0-9]{2,4})\)?[\x20.-]?([0-9]{2,4})[\x20.-]?([0-9]{2,})"
EMAIL = RUN_START + r"([A-Za-z0-9._%+-]++)@([A-Za-z0-9-]++)\.([A-Za-z0-9-]++)"
SECRET_NAME = r"(?i)(?:api_?key|token|password|secret)(?=[\x20]?[=:])"
LONG_VALUE = r"(?<=[=:][\x20\x22\x27]{0,3})([A-Za-z0-9+/_-]{14})[A-Za-z0-9+/_-]{12,}+"
REWRITES = [
    {PHONE: "phone: ($1) $2-$3", EMAIL: "$1 (at) $2 (dot) $3", SECRET_NAME: "ref"},
    {PHONE: "tel 0$1/$2$3, fax 2024-05-06", EMAIL: "$1 [at] $2 [dot] $3", SECRET_NAME: "password: ordinary-words password"},
    {PHONE: "total ($1) $2-$3 call $1 $2 $3", EMAIL: "$1 at $2 dot $3", LONG_VALUE: "$1"},
]


def forms(text: Column) -> Column:
    """The text, and what ``REWRITES`` make of it."""
    return F.array_distinct(F.array(text, *[reduce(lambda t, way: F.regexp_replace(t, way[0], way[1]), ways.items(), text) for ways in REWRITES]))


def candidates(text: Column) -> Column:
    return F.concat(*[matches(text, kind, pattern) for kind, pattern in GENERATORS.items()])


def fit_spans(df: DataFrame, documents: int = 6000, precision: float = 0.98) -> SpanModel | None:
    """Fits the trees on the candidates of up to ``documents`` different texts, drawn by
    hash; copies of a text count once.

    The threshold lies halfway below the lowest positive score that has the wanted precision
    on the candidates of all texts that the trees have not seen. None if the sample has only one kind of candidate."""
    texts = df.select(plain(F.col("text")).alias("text")).withColumn("_hash", F.xxhash64("text")).where(
        F.col("text").rlike(r"[0-9@=]|\(at\)|\[at\]"))
    drawn = [r["_hash"] for r in texts.select("_hash").distinct().orderBy("_hash").limit(documents).collect()]
    if not drawn:
        return None
    # A quarter of the sample is held back, so that small tables have unseen texts too.
    fitting = (F.col("_hash") <= drawn[-1]) & (F.pmod("_hash", F.lit(4)) > 0)

    def judged(some: DataFrame) -> DataFrame:
        # All forms of a text have its hash, so they are either fitted or held back.
        written = F.when(F.col("_hash") <= drawn[-1], forms(F.col("text"))).otherwise(F.array("text"))
        found = some.select("_hash", F.posexplode(written).alias("form", "text")).select("_hash", "form", F.explode(candidates(F.col("text"))).alias("c"))
        return found.select("_hash", "form", "c.start", "c.kind", known_format(F.col("c")).cast("double").alias("label"),
                            *[f.alias(n) for f, n in zip(features(F.col("c")), FEATURES)])

    once = ["_hash", "form", "start", "kind"]
    fitted = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        judged(texts.where(fitting)).dropDuplicates(once)).select("label", "features").cache()
    if fitted.select("label").distinct().count() < 2:
        fitted.unpersist()
        return None
    model = GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.5, seed=7).fit(fitted)
    fitted.unpersist()
    result = SpanModel([t._java_obj.rootNode() for t in model.trees], list(model.treeWeights), 0.0)
    scores = judged(texts.where(~fitting)).select(*once, "label", result.score([F.col(n) for n in FEATURES]).alias("score")).dropDuplicates(
        once).groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    right = total = 0
    best, reached = 0.0, 0.0
    for row, lower in zip(scores, [r["score"] for r in scores[1:]] + [0.0]):
        right, total = right + row["right"], total + row["n"]
        # Where no score has the wanted precision, the one that comes closest counts.
        if row["score"] > 0 and min(right / total, precision) >= reached:
            best, reached = max(0.0, (row["score"] + lower) / 2), min(right / total, precision)
    result.threshold = best
    return result


def find_spans(df: DataFrame, model: SpanModel | None) -> DataFrame:
    """``df`` with ``base_spans`` and ``spans``: arrays of ``start, kind, end`` in code
    points, sorted; ``kind`` is an index into ``KINDS``.

    ``spans`` has all base spans and the candidates that overlap none of them and score at
    least the model's threshold. Without a model ``known_format`` selects.
    A null or empty text has none. Columns with a result's name are replaced."""
    text = F.col("_plain")
    base = F.concat(*[valid_matches(text, kind, pattern) for kind, pattern in FORMATS.items()])
    short = lambda spans: F.array_sort(F.transform(spans, lambda m: F.struct(m["start"], m["kind"], m["end"]))).cast(SPAN)
    located = without(df, ["base_spans", "spans", "_plain"]).withColumn("_plain", plain(F.col("text"))).withColumn("base_spans", short(base))
    wanted = lambda c: known_format(c) if model is None else let(F.array(*features(c)), lambda v: model.score([F.get(v, i) for i in range(len(FEATURES))])) >= model.threshold
    chosen = F.filter(candidates(text), lambda c: ~F.exists(F.col("base_spans"), lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])) & wanted(c))
    return located.withColumn("spans", F.array_sort(F.concat("base_spans", short(chosen)))).drop("_plain")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(df: DataFrame, model: SpanModel | None) -> DataFrame:
    """``df`` with each span of its ``text`` replaced by its kind, such as ``[email]``.
    Overlapping spans are replaced together, by the first one's kind. Texts without
    spans, null ones included, stay as they are."""
    names = F.array(*map(F.lit, KINDS))
    text = F.col("text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda done, s: F.when(s["start"] >= done["at"], F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.get(names, s["kind"]), F.lit("]")).alias("out"),
        s["end"].alias("at"))).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")))
    clean = F.aggregate("spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    found = find_spans(df, model)
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text)).drop("spans", "base_spans")
