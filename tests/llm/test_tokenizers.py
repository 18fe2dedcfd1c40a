import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from skerry.llm import packing, sentencepiece as prefix_bpe, token_counts
from skerry.llm.batches import tokenizer_file
from skerry.llm.packing_plan import plan_packing
from skerry.llm.pretokens import byte_level_ids
from tests.llm.rows import documents, frame

BYTES, WORDS, PIECES = (tokenizer_file(n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))


def odd_texts(count: int) -> list[str]:
    draw = random.Random(5)
    letters = " ▁\n\tabéE'st 漢字😀0123.,<s>\0－　\r\x85\x1c"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(count)] + [
        "a<|endoftext|>b <|startoftext|>", "</s> <unk> <0x41>", "   a  ", "Σας ΣΑΣ İ ﬁ"] + [r[1] or "" for r in documents()]


def test_byte_level_ids_equal_the_library():
    library, texts = Tokenizer.from_file(BYTES), odd_texts(1500)
    for text, ids in zip(texts, byte_level_ids(BYTES).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_sentencepiece_ids_and_texts_equal_the_library():
    library, own = sentencepiece.SentencePieceProcessor(model_file=PIECES), prefix_bpe.load_bpe(PIECES)
    texts = odd_texts(1500)
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text)
        assert np.frombuffer(ids, "<i4").tolist() == expected, repr(text)
        assert own.decode(expected) == library.decode(expected)
    draw = random.Random(6)
    for _ in range(1500):
        ids = [draw.choice([0, 1, 2, draw.randrange(3, 259), draw.randrange(259, 32000)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("chunk, overlap", [(40, 5), (300, 20), (10**6, 200)])
def test_counts_of_chunked_texts_equal_the_library(chunk, overlap):
    library, counter = Tokenizer.from_file(WORDS), token_counts.TokenCounter(WORDS, chunk, overlap)
    texts = odd_texts(400) + ["a" * 500 + " b " * 40, "x" * 2000]
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_length_once_and_waste_little(seed):
    draw = random.Random(seed)
    histogram = {n: draw.randint(1, 40) for n in draw.sample(range(1, 201), draw.randint(1, 150))}
    runs = plan_packing(histogram, 200)
    placed: dict[int, int] = {}
    for pattern, count in runs:
        assert sum(pattern) <= 200 and count > 0
        for n in pattern:
            placed[n] = placed.get(n, 0) + count
    assert placed == histogram
    # First fit decreasing as the yardstick.
    rooms: list[int] = []
    for n in sorted((n for n, c in histogram.items() for _ in range(c)), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(200 - n)
        else:
            rooms[at] -= n
    assert sum(c for _, c in runs) <= len(rooms) * 1.02 + 2
    assert plan_packing({}, 200) == []


def test_packed_pieces_are_gapless_and_whole(spark):
    got = packing.pack(spark, frame(spark), BYTES, capacity=512, keep=["doc_id"]).toPandas()
    library = Tokenizer.from_file(BYTES)
    ids = {r[0]: np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4") for r in documents()}
    for row in got.itertuples():
        assert zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes()) == row.ids_crc32
        assert row.piece == 0 or row.length == 512
    assert got.length.sum() == sum(len(ids[r[0]]) for r in documents())
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() <= 512


def test_tokenizer_operators_on_odd_and_empty_tables(spark):
    rows = token_counts.count_tokens(prefix_bpe.decode(prefix_bpe.encode(frame(spark), PIECES), PIECES), WORDS).collect()
    assert len(rows) == len(documents())
    for r in rows:
        assert r["decoded"] == (r["text"] or "") and r["n_bytes"] == len((r["text"] or "").encode()) and r["n_lines"] == 7
    empty = frame(spark, [])
    assert packing.pack(spark, empty, BYTES).count() == 0 and token_counts.count_tokens(empty, WORDS).count() == 0
    assert os.path.exists(BYTES)
