import random
import re
from collections import Counter, defaultdict

from skerry.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least: int, top: int) -> set:
    """The definition, term by term."""
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = set()
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups.keys() - {None}:
            pair = [(o, sum(far(share[s][t], share[o][t]) for t in kept)) for o in groups if o not in (s, None)]
            term = [(t, far(share[s][t], share[None][t])) for t in kept if groups[s][t] and share[s][t] > share[None][t]]
            for part, items, most in (("pair", pair, len(pair)), ("term", term, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdefghijklm" for b in ("", "x", "é", "漢", "Q", "zz", "o", "ut")]
    rows = [(None, None, None), ("en", "a", ""), ("en", None, "b 1 b"), ("xx", "only", "few words"), ("xx", "b", None)]
    for i in range(240):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["a", "a", "b", "ç", "D"])
        picked = [words[int(len(words) * draw.random() ** (2 + len(source.encode())))] for _ in range(draw.choice([1, 20, 60]))]
        rows.append((lang, source, draw.choice([" ", "-", "\n", "_1"]).join(picked)))
    return rows + rows[-30:]


def test_divergence_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SLAB_CELLS", 90)
    rows = made_up(1)
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "lang string, source string, text string, n int, Term string").repartition(3)
    got = divergence.audit_sources(spark, docs, 10, 10).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(rows, 10, 10)


def test_no_documents_give_no_rows(spark):
    assert divergence.audit_sources(spark, spark.createDataFrame([], "lang string, source string, text string")).isEmpty()


def test_counts_reach_the_result_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([("en", str(i % 2), f"same word{chr(97 + i % 26)}") for i in range(600)], "lang string, source string, text string")
    whole = sorted(map(tuple, divergence.audit_sources(spark, docs).collect()))
    monkeypatch.setattr(divergence, "HELD_TERMS", 1)
    assert sorted(map(tuple, divergence.audit_sources(spark, docs).collect())) == whole
