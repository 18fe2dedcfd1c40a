"""Token counts of texts of any length, with huge texts encoded in parts.

A huge text is cut into overlapping chunks. Each chunk is encoded with offsets,
and two neighbours are spliced at a place in their overlap where both start a
token behind white space: the tokenizer never joins characters across it, so the
tokens on both sides are those of the whole text. Where an overlap has no such
place, it is widened."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skerry.llm.batches import add_columns, grouped
from skerry.llm.pretokens import MEMO_WORDS, SPACES, WORDS, load_tokenizer

SPACE_SET = frozenset(c for c in map(chr, range(0x3001)) if WORDS.fullmatch(c) is None)


class TokenCounter:
    """Counts under a tokenizer file whose split pattern drops white space."""

    def __init__(self, path: str, chunk: int = 50_000, overlap: int = 200):
        self.tokenizer, self.chunk, self.overlap = load_tokenizer(path), chunk, overlap
        if len(self.tokenizer.encode("a b", add_special_tokens=False).ids) != 2 or \
                self.tokenizer.encode(SPACES, add_special_tokens=False).ids[2:]:
            raise ValueError("the tokenizer must drop white space between words")
        self.memo: dict[str, int] = {}

    def starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[begin:end]`` start in the text, in order."""
        offsets = self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([o[0] for o in offsets], np.int64) + begin

    def count_huge(self, text: str) -> int:
        """Tokens of a text longer than a chunk."""
        size = len(text)
        total, counted, begin, end = 0, 0, 0, min(self.chunk, size)
        left = self.starts(text, begin, end)
        while end < size:
            overlap = self.overlap
            while True:
                new_begin = max(begin, end - overlap)
                new_end = min(new_begin + self.chunk + overlap, size)
                right = self.starts(text, new_begin, new_end)
                both = np.intersect1d(left[left > max(new_begin, counted)], right)
                splice = next((p for p in both.tolist() if text[p - 1] in SPACE_SET), None)
                if splice is not None or new_begin == begin:
                    break
                overlap *= 2
            if splice is None:  # no white space since the chunk's begin: encode on from there
                left, end = right, new_end
                continue
            total += int(((left >= counted) & (left < splice)).sum())
            counted, begin, end, left = splice, new_begin, new_end, right
        return total + int((left >= counted).sum())

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts. Those within a chunk are summed over their words,
        of which each worker remembers the counts."""
        words = [[] if len(t) > self.chunk else WORDS.findall(t) for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = list(set().union(*words).difference(self.memo))
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.memo.update(zip(part, (len(e.ids) for e in encoded)))
        get = self.memo.__getitem__
        return [self.count_huge(t) if len(t) > self.chunk else sum(map(get, w)) for t, w in zip(texts, words)]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(df: DataFrame, tokenizer: str, limit: int = 2048, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of the whole
    ``text``, as the tokenizers library counts them without added special tokens.

    A null text counts as empty: no bytes, no tokens. Columns with a result's name
    are replaced; other columns and repeated rows stay."""
    def make(texts: pa.Array) -> list[pa.Array]:
        counter, counts, sizes = token_counter(tokenizer), [], []
        for group in grouped(["" if t is None else t for t in texts.to_pylist()]):
            counts += counter.count(group)
            sizes += [len(t.encode()) for t in group]
        return [pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([c > limit for c in counts], pa.bool_())]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("over_limit", T.BooleanType())]
    return add_columns(df, fields, ["text"], make, keep)
