import random
import re
from collections import Counter

import numpy as np

from skerry.llm import fingerprints, jaccard_join, line_dedup, masked_lm, personal_data, quality_rules, toxicity
from skerry.llm.components import connected_components
from skerry.llm.line_index import LineIndex
from skerry.llm.shingles import shingle_sets
from skerry.llm.window_network import WindowNetwork
from tests.llm.rows import documents, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def roots(links: list[tuple[int, int]], ids) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_shingle_hashes_follow_the_words():
    texts = [r[1] for r in documents()] + ["A b\tc  d e f", "a B c d\n\ne f "]
    sets = shingle_sets([(t or "").encode() for t in texts])
    seen = {}
    for text, hashes in zip(texts, sets):
        assert len(hashes) == len(shingles(text))
        assert seen.setdefault(shingles(text), hashes.tolist()) == hashes.tolist()


def test_parity_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(4)
    for size in (0, 1, 30, 3_000):
        common, a, b = (draw.integers(0, 2**64, n, np.uint64) for n in (size, size // 4, 7))
        one, other = (np.frombuffer(jaccard_join.parity_sketch(np.concatenate([common, x])), np.uint8) for x in (a, b))
        apart = int(np.bitwise_count(one ^ other).sum())
        assert apart <= len(a) + len(b) and apart % 2 == (len(a) + len(b)) % 2
        assert size > 30 or apart >= len(a) + len(b) - 4


def test_fingerprints_estimate_likeness_and_containment():
    long, short = prose(3, 40_000), prose(3, 8_000)
    a, b, c = (fingerprints.write_fingerprint(s, 0.25) for s in shingle_sets([long.encode(), short.encode(), prose(4, 9_000).encode()]))
    x, y = shingles(long), shingles(short)
    assert abs(fingerprints.likeness(a, b) - len(x & y) / len(x | y)) < 0.05
    assert fingerprints.containment(b, a) > 0.95 and fingerprints.likeness(a, c) < 0.05


def test_near_duplicates_equal_all_pairs(spark):
    draw, texts = random.Random(8), [r[1] for r in documents()]
    for family in range(4):
        words = prose(100 + family, 90 + 20 * family).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randint(0, 9999)}"
            texts.append(" ".join(copy))
    rows = [(i, t, "en", 1, "", 0) for i, t in enumerate(texts)] + [(None, "no id", "en", 1, "", 0)]
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = roots(links, range(len(texts)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(spark, frame(spark, rows)).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}
    assert jaccard_join.near_duplicates(spark, frame(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 60)] + [(70, 70)]
    got = {r["id"]: r["root"] for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: r for i, r in roots(links, {x for pair in links for x in pair}).items() if i != r}


def test_line_index_finds_its_keys_only():
    draw = np.random.default_rng(1)
    low, high = draw.integers(0, 2**63, (2, 20_000), dtype=np.uint64)
    low[:50] = low[50]  # equal halves of different keys
    index = LineIndex(low[:15_000], high[:15_000], np.arange(1, 15_001))
    assert (index.lookup(low[:15_000], high[:15_000]) == np.arange(1, 15_001)).all()
    assert not index.lookup(low[15_000:], high[15_000:]).any()


def test_common_lines_go_everywhere(spark, monkeypatch):
    key = lambda line: line.encode().strip(b" \t\n\v\f\r").lower()
    counts = Counter(k for r in documents() for k in {key(x) for x in (r[1] or "").split("\n")})
    expected = sorted("\n".join(x for x in (r[1] or "").split("\n") if not (key(x) and counts[key(x)] >= 3)) for r in documents())
    for pass_bytes, shard_keys in ((line_dedup.PASS_BYTES, line_dedup.SHARD_KEYS), (1, 1)):  # one pass, then one for each shard
        monkeypatch.setattr(line_dedup, "PASS_BYTES", pass_bytes)
        monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
        rows = line_dedup.drop_common_lines(spark, frame(spark), min_documents=3).collect()
        assert sorted(r["text"] for r in rows) == expected
        assert sum(r["n_dropped"] for r in rows) >= 24 and {r["toxic"] for r in rows} == {"own"}


def test_quality_measures_equal_a_plain_count(spark):
    for r in quality_rules.apply_rules(frame(spark)).collect():
        words = WORD.findall(r["text"] or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_personal_data_is_found_and_redacted(spark):
    """The credentials here are made up for the test."""
    rows = [(i, f"{prose(i, 12)} {extra} {prose(i + 50, 8)}", "en", 1, "", 0) for i, extra in enumerate(
        [f'password = "q{i}w8e7r6t5y4u3i2o{i}"' for i in range(60)] + [f"on {1900 + i}-10-{10 + i % 20} 12.30" for i in range(60)]
        + [f"user{i}@mail.example" for i in range(60)])]
    model = personal_data.fit_spans(frame(spark, rows))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(frame(spark, rows), model).collect()}
    assert "[secret]" in clean[7] and "w8e7" not in clean[7] and "[email]" in clean[130]
    assert clean[70] == rows[70][1]
    found = {r["doc_id"]: r["s"] for r in personal_data.find_spans(frame(spark), None).select(
        "doc_id", personal_data.span_list("spans").alias("s")).collect()}
    assert found[9] == "email:0:11,phone:13:30,card:35:54,ip:58:68" and found[0] == "" and found[10] == ""


def test_phone_numbers_and_spelled_addresses_are_redacted(spark):
    """The numbers and addresses are made up for the test."""
    extras = [f"phone: 030 555{i:04d}" for i in range(40)] + [f"reach user{i} (at) mail (dot) example. Then" for i in range(40)]
    extras += [f"call on {1950 + i}-10-{10 + i % 20} or order 4711 555{i:04d}" for i in range(40)]
    rows = [(i, f"{prose(i, 12)} {extra} {prose(i + 50, 8)}", "en", 1, "", 0) for i, extra in enumerate(extras)]
    for model in (personal_data.fit_spans(frame(spark, rows)), None):
        clean = {r["doc_id"]: r["text"] for r in personal_data.redact(frame(spark, rows), model).collect()}
        assert all("phone: [number] " in clean[i] and "reach [contact]. Then" in clean[i + 40] for i in range(40))
        assert all(clean[i] == rows[i][1] for i in range(80, 120))


def test_copies_of_a_text_do_not_fill_the_sample(spark):
    """The credentials here are made up for the test."""
    texts = [f'{prose(i, 12)} password = "q{i}w8e7r6t5y4u3i2o{i}"' if i % 2 else f"{prose(i, 12)} on {1900 + i}-10-10 12.30" for i in range(80)]
    hashed = frame(spark, [(i, t, "en", 1, "", 0) for i, t in enumerate(texts)]).selectExpr("text", "xxhash64(text) AS h")
    first = hashed.orderBy("h").first()["text"]
    once, often = ([(i, t, "en", 1, "", 0) for i, t in enumerate(texts + [first] * n)] for n in (0, 300))
    alone, crowded = (personal_data.fit_spans(frame(spark, rows), documents=60) for rows in (once, often))
    assert crowded is not None and crowded.threshold == alone.threshold and crowded.weights == alone.weights


def test_severity_follows_marks(spark):
    """The insults are stand-in words, invented for the test."""
    draw, words, toxic = random.Random(2), [], []
    for i in range(600):
        marks = draw.sample(["grubbish", "grubbler", "snollig", "fopdood"], draw.randint(1, 4)) if i % 4 == 0 else []
        words.append({*prose(i, 40).split(), f"w{i}", *marks})
        toxic.append(int(i % 4 == 0))
    model = toxicity.fit_from_words(words[:400], toxic[:400])
    verdicts = [model.expected(w) >= model.limit for w in words[400:]]
    assert verdicts == [t == 1 for t in toxic[400:]]
    rows = toxicity.score_severity(frame(spark), model).collect()
    assert len(rows) == len(documents()) and not any(r["toxic"] for r in rows)
    assert toxicity.fit_from_words([], []).expected({"a"}) < 1e-9


def test_network_gradient_and_word_order(spark):
    network = WindowNetwork(5, 3, np.random.default_rng(0).normal(0, 0.5, 4 * 6 * 3 + 3 * 5 + 5))
    around, target = np.array([[0, 5, 2, 3], [1, 1, 4, 5]]), np.array([2, 0])
    loss = lambda flat: -float(WindowNetwork(5, 3, flat).log_probabilities(around, target).astype(float).mean())
    slope = network.gradient(around, target)
    for i in range(0, len(slope), 7):
        step = np.zeros(len(slope), np.float32)
        step[i] = 0.01
        assert abs((loss(network.flat + step) - loss(network.flat - step)) / 0.02 - slope[i]) < 2e-3
    ordered = "the river runs under the old bridge and the lamp burns in the window of the house".split()
    texts = [" ".join(ordered * 4)] * 60
    mixed = random.Random(3).sample(ordered * 4, len(ordered) * 4)
    rows = [(i, t, "en", 1, "", 0) for i, t in enumerate([*texts, " ".join(mixed), None, ""])]
    got = {r["doc_id"]: r for r in masked_lm.score_texts(spark, frame(spark, rows)).collect()}
    assert got[0]["mean_log_probability"] > got[60]["mean_log_probability"]
    assert got[61]["log_probability"] == 0 and got[62]["mean_log_probability"] is None


def test_grouped_classes_sum_to_one_and_have_right_slopes():
    network = WindowNetwork(6, 3, np.random.default_rng(0).normal(0, 0.5, 4 * 7 * 3 + 4 * 6 + 4 * 2), groups=2)
    around, target = np.array([[0, 6, 2, 3], [1, 1, 4, 6], [1, 5, 4, 6]]), np.array([2, 0, 5])
    every = network.log_probabilities(np.repeat(around, 6, axis=0), np.tile(np.arange(6), 3))
    assert np.allclose(np.exp(every).reshape(3, 6).sum(axis=1), 1, atol=1e-5)
    loss = lambda flat: -float(WindowNetwork(6, 3, flat, groups=2).log_probabilities(around, target).astype(float).mean())
    slope = network.gradient(around, target)
    for i in range(len(slope)):
        step = np.zeros(len(slope), np.float32)
        step[i] = 0.01
        assert abs((loss(network.flat + step) - loss(network.flat - step)) / 0.02 - slope[i]) < 2e-3


def test_rare_words_have_their_own_counts(spark, monkeypatch):
    """Both words share a class and have no neighbours, so only their counts differ."""
    monkeypatch.setattr(masked_lm, "VOCABULARY", 110)
    texts = [" ".join(f"w{i}" for i in range(150))] * 60 + ["xring"] * 40 + ["yring"] * 5 + ["zring"]
    rows = masked_lm.score_texts(spark, frame(spark, [(i, t, "en", 1, "", 0) for i, t in enumerate(texts)])).collect()
    got = {r["text"]: r["log_probability"] for r in rows}
    assert len(rows) == len(texts)
    assert abs(got["xring"] - got["yring"] - np.log(8)) < 1e-6 and abs(got["yring"] - got["zring"] - np.log(5)) < 1e-6
    assert masked_lm.Classes.for_words(10**9).size > 5 * masked_lm.Classes.for_words(10**7).size


def test_copies_of_the_network_stay_small_beside_the_texts():
    """Words and parameters take about as many bytes each."""
    for words in (10**8, 10**9, 10**10):
        kinds = masked_lm.Classes.for_words(words)
        assert masked_lm.copies(kinds, 1) * kinds.network().flat.size < words / 3
    assert masked_lm.copies(masked_lm.Classes.for_words(1000), 12) == 12


def test_training_rounds_cover_every_word_once():
    places = np.concatenate([np.arange(100)[masked_lm.places_of(turn)] for turn in range(masked_lm.ROUNDS)])
    assert sorted(places) == list(range(100))


def test_scores_of_any_size_give_probabilities():
    """Small scores are not shifted before their exponentials are taken, large ones are."""
    around, target = np.zeros((16, 4), np.int64), np.arange(16)
    for factor, small in ((1, True), (3000, False)):
        network = WindowNetwork(16, groups=4)
        network.flat *= np.float32(factor)
        assert network.small() is small
        logs = network.log_probabilities(around, target)
        assert np.isfinite(logs).all() and abs(np.exp(logs).sum() - 1) < 1e-4


def test_sliced_steps_equal_one_step(monkeypatch):
    monkeypatch.setattr(masked_lm, "SLICE", 7)
    flat, square, slope = (np.linspace(a, 1, 20, dtype=np.float32) for a in (-1, 0.1, -3))
    expected = flat - np.float32(0.1) * slope / np.sqrt(square + slope * slope)
    masked_lm.descend(flat, square, slope)
    assert np.allclose(flat, expected, atol=1e-6)
