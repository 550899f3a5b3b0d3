"""Token counts of texts under a merge-based (BPE) SentencePiece model, without building the tokens.

A text starts as a linked list of characters. A heap holds every adjacent pair
that the model can merge; the pair of the lowest rank, leftmost first, is merged
until none is left. Each merge makes one token of two, so the count is the number
of initial symbols minus the number of merges. A character without a piece of its
own counts as its UTF-8 bytes.

No piece reaches across the start of a word or across a character that occurs in
no longer piece. A text therefore falls into short stretches whose counts add up,
and each worker keeps the counts of the stretches that it has met, up to a fixed
number of characters.

The model's own normaliser runs first, so that counts equal those of the library.
A null or empty text has no tokens. Whole texts are counted, whatever their length.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of stretches that a worker remembers; with their counts they take about 80 MB.
KEPT_CHARACTERS = 5_000_000


#: Above every symbol's number, so that a pair of symbols is one integer.
SYMBOLS = 1 << 24


class MergeCounter(dict):
    """Maps a stretch of normalised text to its number of tokens."""

    def __init__(self, model_file: str) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(len(self.model)) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i))]
        names = [self.model.id_to_piece(i) for i in sorted(plain, key=self.model.get_score, reverse=True)]
        longer = [name for name in names if len(name) > 1]
        # A merged symbol's number is its rank; characters come after.
        self.symbols = {name: rank for rank, name in enumerate(longer)}
        for char in sorted({char for name in longer for char in name}):
            self.symbols[char] = len(self.symbols)
        halves = ((self.symbols.get(name[:i]), self.symbols.get(name[i:]), rank) for rank, name in enumerate(longer) for i in range(1, len(name)))
        self.pairs = {left * SYMBOLS + right: rank for left, right, rank in halves if left is not None and right is not None}
        self.single = {name for name in names if len(name) == 1}
        self.has_bytes = any(self.model.is_byte(i) for i in range(len(self.model)))
        joining = re.escape("".join(sorted({char for name in longer for char in name} - {SPACE})))
        inner = any(SPACE in name.lstrip(SPACE) for name in longer)
        self.stretches = re.compile(f"[{joining}{SPACE}]+|." if inner else f"{SPACE}*[{joining}]+|{SPACE}+|.", re.DOTALL)
        self.room = KEPT_CHARACTERS

    def merged(self, stretch: str) -> int:
        """The number of tokens left after all merges.

        ``after`` and ``before`` link the symbols that are left; a merged one lives on at its
        left half's place. Entries of the heap are rank * length + place, so equal ranks go from left to right.
        """
        if len(stretch) == 1:
            return 1 if stretch in self.single or not self.has_bytes else len(stretch.encode())
        end, pairs, symbols = len(stretch), self.pairs.get, [self.symbols[char] for char in stretch]
        heap = [rank * end + i for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := pairs(a * SYMBOLS + b)) is not None]
        heapify(heap)
        symbols.append(-1)
        after, before, merges = list(range(1, end + 1)), list(range(-1, end - 1)), 0
        while heap:
            rank, i = divmod(heappop(heap), end)
            j = after[i]
            if pairs(symbols[i] * SYMBOLS + symbols[j]) != rank:
                continue  # one of the two has been merged with another neighbour since
            merges += 1
            symbols[i], symbols[j] = rank, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (right := pairs(rank * SYMBOLS + symbols[k])) is not None:
                    heappush(heap, right * end + i)
            if i and (left := pairs(symbols[before[i]] * SYMBOLS + rank)) is not None:
                heappush(heap, left * end + before[i])
        if self.has_bytes and not self.single.issuperset(stretch):  # what is left without a piece of its own counts as bytes
            merges -= sum(len(char.encode()) - 1 for char, symbol in zip(stretch, symbols) if symbol == self.symbols[char] and char not in self.single)
        return end - merges

    def __missing__(self, stretch: str) -> int:
        count = self.merged(stretch)
        if len(stretch) <= self.room:  # frequent ones come early, so they are among those kept
            self.room -= len(stretch)
            self[stretch] = count
        return count

    def count(self, text: str | None) -> int:
        """The number of tokens of a text."""
        return sum(map(self.__getitem__, self.stretches.findall(self.model.normalize(text)))) if text else 0


@lru_cache(maxsize=1)
def merge_counter(model_file: str) -> MergeCounter:
    """The model's merges, loaded once in each worker process."""
    return MergeCounter(model_file)


def count_tokens(text: Column, model_file: str) -> Column:
    """The number of tokens of a text. Every executor must have the model file."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = merge_counter(model_file)
        return pa.array([counter.count(value.as_py()) for value in texts], pa.int64())

    return counted(text)
