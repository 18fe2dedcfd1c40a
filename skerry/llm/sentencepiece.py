"""SentencePiece BPE encoding and decoding by a prefix table.

Merging pairs by priority leaves one possible last token for every prefix of a
word: the token that ends there and that is compatible with the last token of
the prefix before it. Two tokens are compatible if merging their joined text
gives the same two tokens again. The table is filled from left to right, with an
automaton naming the tokens that end at each character, and read backwards."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from skerry.llm.batches import add_columns, grouped

SPACE = "▁"  # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
# Words and token pairs that a worker remembers before it starts afresh.
MEMO_WORDS, MEMO_PAIRS = 500_000, 1_000_000


class PrefixTableBpe:
    """Encodes and decodes with the pieces and scores of a BPE model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normalizer, types = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != 2 or normalizer.precompiled_charsmap or USER_DEFINED in types
                or BYTE not in types or normalizer.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("the model must be BPE with byte fallback and without text normalization")
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        raw_bytes = {i: bytes([b]) for b, i in byte_ids.items()}
        self.led = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        surface = {UNKNOWN: proto.trainer_spec.unk_surface, CONTROL: ""}
        self.surface = [raw_bytes.get(i) or surface.get(p.type, p.piece.replace(SPACE, " ")).encode()
                        for i, p in enumerate(proto.pieces)]
        self.control = {i for i, p in enumerate(proto.pieces) if p.type == CONTROL}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.packed = {p: np.int32(i).astype("<i4").tobytes() for p, i in self.ids.items()}
        # A text can be cut wherever no piece reaches over the cut: the finest of these
        # ways that leaves every piece whole is used.
        letters = re.escape("".join(sorted({c for p in self.ids for c in p if c.isalpha()})))
        ways = [f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}\n]+|{SPACE}+|\n",
                f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n", r"(?s).+"]
        self.units = next(w for w in map(re.compile, ways) if all(map(w.fullmatch, self.ids)))
        self.compatible: dict[tuple[str, str], bool] = {}
        self.memo: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The definition: again and again join the adjacent pair whose joined text
        is the piece with the highest score, the leftmost of equals."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: score.get(parts[i] + parts[i + 1], -np.inf))
            if parts[best] + parts[best + 1] not in score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        found = self.compatible[left, right] = self.merge(left + right) == [left, right]
        return found

    def tokens(self, word: str) -> list[str]:
        """The word's pieces; a character without a piece stands for itself."""
        last = ["", *word]
        settled, compatible = -1, self.compatible.get
        # At each character the automaton names the longest piece first.
        for end, piece in self.automaton.iter(word):
            if end != settled:
                start = end + 1 - len(piece)
                fits = start == 0 or compatible((last[start], piece))
                if fits or (fits is None and self.fits(last[start], piece)):
                    last[end + 1], settled = piece, end
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def word_ids(self, word: str) -> bytes:
        return b"".join([self.packed.get(piece) or np.array([self.byte_ids[b] for b in piece.encode()], "<i4").tobytes()
                         for piece in self.tokens(word)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian int32 bytes."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        if len(self.compatible) > MEMO_PAIRS:
            self.compatible.clear()
        units = [self.units.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        for word in set().union(*units).difference(self.memo):
            self.memo[word] = self.word_ids(word)
        return [b"".join(map(self.memo.__getitem__, u)) for u in units]

    def decode(self, ids: list[int]) -> str:
        first = next((i for i in ids if i not in self.control), None)
        # A control id ends a character as well as a run of bytes.
        runs = [ids] if self.control.isdisjoint(ids) else [
            list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        text = "".join(lenient(b"".join(map(self.surface.__getitem__, run))) for run in runs)
        if self.prefix and first in self.led:
            text = text[1:]
        return text


def lenient(raw: bytes) -> str:
    """UTF-8 text in which each byte outside a valid character becomes U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        out, at = [], 0
    while at < len(raw):
        for size in (1, 2, 3, 4):
            try:
                out.append(raw[at:at + size].decode())
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            at += 1
    return "".join(out)


@lru_cache(maxsize=2)
def load_bpe(path: str) -> PrefixTableBpe:
    """This worker's encoder for a model file; its memo lasts over tasks."""
    with open(path, "rb") as file:
        return PrefixTableBpe(file.read())


def encode(df: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``ids``: the SentencePiece ids of the whole ``text``, without begin
    or end ids. A null or empty text has no ids. Other columns, repeated rows and
    their order within a partition stay; a column named ``ids`` is replaced."""
    def make(texts: pa.Array) -> list[pa.Array]:
        found = [i for group in grouped(["" if t is None else t for t in texts.to_pylist()])
                 for i in load_bpe(model).encode(group)]
        ends = np.cumsum([0, *(len(i) // 4 for i in found)]).astype("i4")
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))]

    return add_columns(df, [T.StructField("ids", T.ArrayType(T.IntegerType()))], ["text"], make, keep)


def decode(df: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``decoded``: the text of ``ids``. Null ids give an empty text. A
    column named ``decoded`` is replaced."""
    def make(ids: pa.Array) -> list[pa.Array]:
        bpe, flat = load_bpe(model), ids.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
        return [pa.array([bpe.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())]

    return add_columns(df, [T.StructField("decoded", T.StringType())], ["ids"], make, keep)
