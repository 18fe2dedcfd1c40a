"""Library token ids of whole texts, at the cost of their distinct words.

A pre-tokenizer that never lets a token run over white space (other than one
leading space) makes the ids of a text the concatenation of the ids of its
space-led words. Each worker remembers the ids of the words it has seen and asks
the tokenizer library only for new ones."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0  -     　"
# One space and the word behind it; otherwise a run of white space, which leaves
# its last character to a following word.
SPACE_LED = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
WORDS = re.compile(f"[^{SPACES}]+")
# Words that a worker remembers before it starts afresh (roughly 200 bytes each).
MEMO_WORDS = 600_000


# The split pattern of byte-level BPE files that take a word with its space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ranked_encoding(path: str) -> tiktoken.Encoding | None:
    """The same vocabulary for tiktoken, which encodes short words several times
    faster. None if the ids don't follow the order of the merges, as it needs."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    if made != sorted(made):
        return None
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if all(c in byte_of for c in t)}
    merged = set(made)
    ranks = {t: i for t, i in ranks.items() if len(t) == 1 or i in merged}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class ByteLevelIds:
    """Token ids under a byte-level BPE file whose split pattern keeps a single
    space with the word behind it. ``encode`` returns little-endian uint32 bytes."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        ranked = ranked_encoding(path)
        self.words = ranked.encode_ordinary if ranked else lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        self.memo: dict[str, bytes] = {}

    def _learn(self, units: set[str]) -> None:
        # Words are encoded as lines of one text: the line feed between two of
        # them is a token of its own. Runs of white space are encoded singly.
        words = [u for u in units if not u.isspace()]
        for unit in units.difference(words):
            self.memo[unit] = self._direct(unit)
        for start in range(0, len(words), 20_000):
            part = words[start:start + 20_000]
            ids = np.array(self.words("\n".join(part) + "\n"), "<u4")
            ends = np.flatnonzero(ids == self.newline)
            if len(ends) != len(part):
                self.memo.update((u, self._direct(u)) for u in part)
                continue
            raw, at = ids.tobytes(), 0
            for unit, end in zip(part, ends.tolist()):
                self.memo[unit] = raw[4 * at:4 * end]
                at = end + 1

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        special = [any(s in t for s in self.special) for t in texts]
        units = [[] if odd else SPACE_LED.findall(t) for t, odd in zip(texts, special)]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = set().union(*units).difference(self.memo)
        if new:
            self._learn(new)
        get = self.memo.__getitem__
        return [self._direct(t) if odd else b"".join(map(get, u)) for t, u, odd in zip(texts, units, special)]


@lru_cache(maxsize=2)
def byte_level_ids(path: str) -> ByteLevelIds:
    """This worker's encoder for a tokenizer file; its memo lasts over tasks."""
    return ByteLevelIds(path)
