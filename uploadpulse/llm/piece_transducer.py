"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model's pieces are compiled into arcs that read a stretch of the normalised
text and write a token id. Characters without a piece get arcs that write one
id for each byte. For the merge-based (BPE) models supported here, two pieces may follow each
other at weight 0 if merging the text of both would leave them apart; else the
weight is infinite. The shortest path through a text then is the one path of
weight 0, and equals what the merges give.

No piece reaches across the start of a word, so the transducer passes through
one state there, and the path of a text is the paths of its words in a row.
Each worker keeps the paths of words that it has met, within a fixed limit.

A null or empty text has no tokens. Decoding gives the text back exactly, except
that a literal U+2581, which stands for a space in pieces, comes back as a space.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
KEPT_WORDS = 500_000
NEVER = float("-inf")


class Transducer(dict):
    """Maps a word of normalised text to its token ids, as packed 32-bit integers."""

    def __init__(self, model_file: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in range(len(names))]
        self.ids = {name: i for i, name in enumerate(names) if not special[i] and not self.model.is_byte(i)}
        self.scores = {name: self.model.get_score(i) for name, i in self.ids.items() if len(name) > 1}
        self.bytes = {int(name[3:-1], 16): i for i, name in enumerate(names) if self.model.is_byte(i)}
        self.outputs = [b"" if special[i] else bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(names)]
        self.starts = {name[:i] for name in self.scores for i in range(2, len(name) + 1)}
        self.apart: dict[tuple[str, str], bool] = {}
        joining = re.escape("".join(sorted({char for name in self.scores for char in name} - {SPACE})))
        inner = any(SPACE in name.lstrip(SPACE) for name in self.scores)
        self.words = re.compile(f"[{joining}{SPACE}]+|." if inner else f"{SPACE}*[{joining}]+|{SPACE}+|.", re.DOTALL)

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends with exactly these two (or one, if ``left`` is empty)."""
        parts, border, known, score = list(left + right), len(left), True, self.scores.get
        merges = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while known and merges and (best := max(merges)) > NEVER:
            i = merges.index(best)
            known = i != border - 1
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            border -= i < border
            del merges[i]
            if i:
                merges[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(merges):
                merges[i] = score(parts[i] + parts[i + 1], NEVER)
        known = known and parts == ([left, right] if left else [right])
        if len(self.apart) < KEPT_WORDS:
            self.apart[left, right] = known
        return known

    def path(self, word: str) -> list[str]:
        """The pieces on the shortest path through a word.

        The search goes depth first and tries long arcs first. Only one path of
        weight 0 leads to any place in the word, so no place is entered twice.
        """
        ids, apart, starts, length = self.ids, self.apart, self.starts, len(word)
        pieces, last, at, size = [], "", 0, 0
        while at < length:
            if not size:  # a new place: no piece is longer than the stretch that starts one
                size = 1
                while at + size < length and word[at:at + size + 1] in starts:
                    size += 1
            piece = word[at:at + size]
            if piece in ids or size == 1:
                fits = apart.get((last, piece))
                if self._adjacent(last, piece) if fits is None else fits:
                    pieces.append(piece)
                    last, at, size = piece, at + size, 0
                    continue
            size -= 1
            while not size:  # a dead end: try a shorter arc from the place before
                size = len(pieces.pop()) - 1
                at -= size + 1
                last = pieces[-1] if pieces else ""
        return pieces

    def __missing__(self, word: str) -> bytes:
        ids = [i for piece in self.path(word)
               for i in ([self.ids[piece]] if piece in self.ids else [self.bytes.get(byte, self.model.unk_id()) for byte in piece.encode()])]
        packed = array("i", ids).tobytes()
        if len(self) < KEPT_WORDS:  # frequent words come early, so they are among those kept
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(self.model.normalize(text)))), np.int32) if text else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space that the normaliser puts first."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def transducer(model_file: str) -> Transducer:
    """The compiled model, one for each worker process."""
    return Transducer(model_file)


def encode(text: Column, model_file: str) -> Column:
    """Token ids of a text as an array. Every executor must have the model file."""
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        machine = transducer(model_file)
        ids = [machine.encode(value.as_py() or "") for value in texts]
        ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))

    return encoded(text)


def encode_and_check(text: Column, model_file: str) -> Column:
    """``ids``, the token ids of a text, and ``exact``, whether they decode to it, both in one pass over the texts."""
    @F.arrow_udf("struct<ids: array<int>, exact: boolean>")
    def encoded(texts: pa.Array) -> pa.Array:
        machine = transducer(model_file)
        values = [value or "" for value in texts.to_pylist()]
        ids = [machine.encode(value) for value in values]
        ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
        exact = [machine.decode(x) == value for x, value in zip(ids, values)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids])), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encoded(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of token ids; empty for null."""
    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        machine = transducer(model_file)
        return pa.array([machine.decode(value.values.to_numpy()) if value.is_valid else "" for value in arrays], pa.string())

    return decoded(ids)
