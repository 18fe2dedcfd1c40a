import random
import re
import time

from pyspark.sql import functions as F

from skerry.llm import personal_data

# The definition of each kind, without anchors or possessive repeats.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_matching(spark):
    """The personal data is invented for the test."""
    draw = random.Random(4)
    pieces = ["a@b.co", "@", ".", "x.y-1", "10.0.0.7", "256.1.1.1.9.8.7", "4111 1111 1111 1111", "+1 (555) 010-9999", "(", " ", "-", "é", "😀", "7", "\n", "%+"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 14))) for _ in range(1500)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_spans(docs, None).select("doc_id", personal_data.span_list("base_spans").alias("s")).collect()
    for row in found:
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(PLAIN.items())
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if holds(kind, m.group())]
        assert row.s == ",".join(s for *_, s in sorted(spans)), texts[row.doc_id]


def test_long_runs_take_linear_time(spark):
    runs = ["a" * 400_000 + "@", "1" * 400_000, "(" * 400_000, "a" * 400_000 + " (at) b"]
    docs = spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "doc_id long, text string")
    begun = time.monotonic()
    assert personal_data.find_spans(docs, None).agg(F.sum(F.size("base_spans"))).first()[0] == 0
    assert time.monotonic() - begun < 60


def test_trees_select_what_fixed_formats_miss(spark):
    """All names, numbers and secrets are invented for the test."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abdegiklmnorstu", k=draw.randint(2, 9)))
    values = [lambda: f"+1 ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}", lambda: f"{word()}.{word()}@{word()}.example",
              lambda: f'token = "{draw.getrandbits(160):040x}"', lambda: f"{draw.randint(1990, 2030)}", lambda: f"{draw.getrandbits(26)}", lambda: f"id={word()}{word()}"]
    texts = [" ".join(draw.choice(values)() if draw.random() < 0.1 else word() for _ in range(30)) for _ in range(400)]
    docs = lambda some: spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
    model = personal_data.fit_spans(docs(texts))
    wanted = {"phone: 555 010 9999 now": "number:7:19", "call us at (980) 555-6268": "number:11:25", "write to jo (at) site (dot) org": "contact:9:31",
              "password = Ab3dEf6hIj9kLm2n": "secret:11:27", "on 2024-05-06 phone 2024-05-06": "", "id = Ab3dEf6hIj9kLm2n": "", "total 5550109999": "",
              "mail a@b.co": "email:5:11"}
    spans = lambda: {r.text: r.spans for r in personal_data.find_spans(docs(wanted), model).select("text", personal_data.span_list("spans").alias("spans")).collect()}
    assert spans() == wanted
    # Nothing but the score selects: out of reach, only the fixed formats stay.
    model.threshold = float("inf")
    assert spans() == {text: span if "email" in span else "" for text, span in wanted.items()}
