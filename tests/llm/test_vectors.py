import numpy as np
from pyspark.sql import functions as F

from skerry.llm import hard_negatives, vector_dedup
from skerry.llm.vector_dedup import near_duplicate_vectors
from skerry.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, Unit string, cell int"


def made_up(seed: int, n: int = 900, width: int = 12) -> list[tuple]:
    """Random vectors with families around the threshold, exact copies, and odd rows."""
    draw = np.random.default_rng(seed)
    plain = draw.normal(size=(n, width))
    for start in range(0, n // 2, 40):
        plain[start:start + 30] = plain[start] + draw.normal(size=(30, width)) * draw.choice([0.1, 0.25, 0.3])
    plain[100:160] = plain[100]
    plain[200:230] = 3 * plain[200]
    vectors = plain.astype(np.float32).tolist()
    vectors += [None, [], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, vectors[0][:3], vectors[0][:3] + [0.0]]
    ids = draw.permutation(len(vectors))
    return [(int(i), v, None if k % 97 == 5 else int(draw.integers(4)), "own", 3) for k, (i, v) in enumerate(zip(ids, vectors))]


def sound(vector, width: int = 12):
    if vector is None or any(x is None or not np.isfinite(x) for x in vector):
        return None
    return np.array(list(vector) + [0.0] * (width - len(vector)))


def expected_groups(rows, threshold: float) -> dict:
    ids = [r[0] for r in rows if sound(r[1]) is not None and sound(r[1]).any()]
    x = np.array([sound(r[1]) for r in rows if r[0] in set(ids)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= threshold
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    for _ in ids:
        lower = np.minimum(root, np.where(linked, root, max(ids)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    out = {r[0]: (0, r[0], True) for r in rows}
    return out | {i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), root)}


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up(3)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = expected_groups(rows, 0.95)
    assert len({g[1] for g in want.values()}) > 100 and max(g[0] for g in want.values()) >= 59
    for cell_rows, tile in ((10_000, 8192), (40, 8192), (200, 50)):
        monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile)
        got = near_duplicate_vectors(spark, table, 0.95, cell_rows).collect()
        assert len(got) == len(rows)
        assert {r[0]: tuple(r[1:]) for r in got} == want


def expected_negatives(rows, anchors) -> set:
    x = {i: (np.floor(256 * sound(v)).astype(np.int64), label) for i, v, label, *_ in rows if sound(v) is not None and label is not None}
    out = set()
    for a in anchors & x.keys():
        scores = {i: int(v @ x[a][0]) for i, (v, _) in x.items() if i != a}
        first = lambda items: sorted(items, key=lambda i: (-scores[i], i))[:5]
        for p in first(i for i in scores if x[i][1] == x[a][1]):
            near = first(i for i in scores if x[i][1] != x[a][1] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p])
            out |= {(a, p, k + 1, n, scores[p], scores[n]) for k, n in enumerate(near)}
    return out


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    rows = made_up(5)
    anchors = {r[0] for r in rows if r[0] % 10 == 0}
    want = expected_negatives(rows, anchors)
    assert len(want) > 500
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for window, held, together in ((256, 10**6, 512), (8, 20, 7)):
        monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", window)
        monkeypatch.setattr(hard_negatives, "HELD", held)
        monkeypatch.setattr(hard_negatives, "ANCHORS", together)
        got = mine_hard_negatives(spark, table, F.col("vec_id") % 10 == 0).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_score_bounds_hold_and_leave_windows_out():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    codes = np.floor(200 * (centres[draw.integers(6, size=600)] + 0.1 * draw.normal(size=(600, 8))))
    references = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    norm = np.linalg.norm(codes, axis=1)
    angles = np.arccos(np.clip(codes @ references.T / norm[:, None], -1, 1))
    import pyarrow as pa
    table = pa.table({"vec_id": np.arange(600), "label": np.zeros(600, np.int64), "norm": norm,
                      "codes": [c.tobytes() for c in codes.astype("<i4")], "angles": [a.tobytes() for a in angles]})
    block = hard_negatives.Block(table)
    least, largest = block.score_bounds(angles, norm)
    for w, rows in enumerate(block.windows):
        scores = codes @ block.codes[rows].T
        assert (scores.min(axis=1) >= least[:, w]).all() and (scores.max(axis=1) <= largest[:, w]).all()
    own = (codes @ codes.T).max(axis=1)
    assert (largest < 0.8 * own[:, None]).mean() > 0.1


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(spark, empty).isEmpty()
    assert mine_hard_negatives(spark, empty, F.col("vec_id") % 10 == 0).isEmpty()
