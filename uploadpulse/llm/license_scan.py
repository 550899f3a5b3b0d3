"""License scans: an exact set-similarity join of text blocks with license notices.

A block matches a notice when it holds at least ``containment`` of the notice's
distinct words. Blocks are the lines of the text and, as notices are often
wrapped, all runs of words a little longer than the notice, across line breaks.
The join is exact and rarely compares anything:

* Words of notices are ordered by how many documents hold them, the rarest
  first. A matching block must hold one of the first few words of that order
  (the prefix), so most texts are passed over after a search for a few rare words.
* A block with fewer distinct words than the match needs is skipped (length).
* Words are looked up in order, and the search ends as soon as the words still
  to come cannot reach the threshold (position).

Notices form a short, fixed list that is sent to every task. A null or empty
text has no block and no match.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and their labels.
NOTICES = {
    "agpl": "Licensed under the GNU Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: ASCII letters in lower case; every other ASCII character but digits separates words.
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256))
FOLD_IN_LINES = FOLD[:10] + b"\n" + FOLD[11:]


def words_of(text: str) -> list[bytes]:
    """The words of a text, in order."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


@dataclass(frozen=True)
class Notice:
    """A notice's distinct words, the rarest first, how many of them a match needs, and the length of runs that are blocks."""

    label: str
    words: tuple[bytes, ...]
    needed: int
    span: int

    @property
    def prefix(self) -> tuple[bytes, ...]:
        """A matching block holds at least one of these."""
        return self.words[: len(self.words) - self.needed + 1]


def document_counts(text: Column, words: list[bytes], frame: DataFrame) -> dict[bytes, int]:
    """How many texts of a frame hold each of a few words."""
    wanted = frozenset(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                held.update(wanted.intersection((value.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLD).split()))
        yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())}, pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    counted = frame.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.collect()}


def order_notices(notices: dict[str, str], counts: dict[bytes, int], containment: float) -> list[Notice]:
    """Notices with their words in the global order, the rarest word first."""
    ordered = []
    for label, text in sorted(notices.items()):
        words = tuple(sorted(set(words_of(text)), key=lambda word: (counts.get(word, 0), word)))
        # The notice makes up at least the same share of a run as a run must hold of it.
        span = math.ceil(len(words_of(text)) / containment - 1e-9)
        ordered.append(Notice(label, words, math.ceil(containment * len(words) - 1e-9), span))
    return ordered


def best_run(words: list[bytes], notice: Notice) -> tuple[int, int]:
    """The most distinct words of a notice in any ``span`` words in a row, and the first word of the first such run."""
    rare, wanted = set(notice.prefix), frozenset(notice.words)
    most = first = done = 0
    near: deque[int] = deque()
    held: Counter[bytes] = Counter()
    for place in sorted(at for word in rare for at in places_of(words, word)):
        # Only runs around a word of the prefix can match; neighbouring ones are read once.
        for at in range(max(done, place - notice.span + 1), min(len(words), place + notice.span)):
            done = at + 1
            word = words[at]
            if word not in wanted:
                continue
            near.append(at)
            held[word] += 1
            while near[0] <= at - notice.span:
                gone = words[near.popleft()]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            if len(held) > most:
                most, first = len(held), near[0]
    return most, first


def places_of(words: list[bytes], word: bytes) -> Iterator[int]:
    """Where a word stands in a list."""
    at = -1
    with suppress(ValueError):
        while True:
            at = words.index(word, at + 1)
            yield at


def line_of(folded: bytes, number: int) -> int:
    """The line, from 0, that holds a word given by its number."""
    for line, content in enumerate(folded.split(b"\n")):
        number -= len(content.split())
        if number < 0:
            return line
    raise IndexError("no such word")


def best_matches(folded: bytes, words: list[bytes], notices: list[Notice]) -> dict[str, tuple[float, int]]:
    """For each notice that matches a block of a folded text, its highest containment and the line, from 0, where such a block starts."""
    near = [notice for notice in notices if any(word in folded for word in notice.prefix)]
    found: dict[str, tuple[float, int]] = {}
    for number, line in enumerate(folded.split(b"\n")) if near else ():
        close = [notice for notice in near if any(word in line for word in notice.prefix)]
        block = set(line.split()) if close else set()
        for notice in close:
            spare = len(notice.words) - notice.needed
            if len(block) < notice.needed:
                continue
            missed = 0
            for word in notice.words:
                missed += word not in block
                if missed > spare:
                    break
            else:
                share = 1 - missed / len(notice.words)
                if share > found.get(notice.label, (0.0, 0))[0]:
                    found[notice.label] = (share, number)
    for notice in near:
        if len(words) < notice.needed or found.get(notice.label, (0.0, 0))[0] == 1:
            continue
        most, first = best_run(words, notice)
        share = 1 - (len(notice.words) - most) / len(notice.words)
        if most >= notice.needed and share > found.get(notice.label, (0.0, 0))[0]:
            found[notice.label] = (share, line_of(folded, first))
    return found


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where a phrase's words stand one after the other, by number of the first word."""
    return [i for i, word in enumerate(words) if word == phrase[0] and words[i : i + len(phrase)] == phrase]


def scan(text: Column, notices: list[Notice], phrases: dict[str, str]) -> Column:
    """Notices and phrases found in a text.

    A struct of the number of words, the places of all phrases (``label``, first
    word) and the matching notices (``label``, ``containment``, ``line``).
    """
    wanted = {label: words_of(phrase) for phrase, label in phrases.items()}

    def look(text: str | None) -> tuple:
        folded = (text or "").encode("utf-8", "surrogatepass").translate(FOLD_IN_LINES)
        words = folded.split()
        places = [{"label": label, "word": at} for label, phrase in wanted.items() if all(word in folded for word in phrase)
                  for at in phrase_places(words, phrase)]
        found = best_matches(folded, words, notices)
        return len(words), places, [{"label": label, "containment": share, "line": line} for label, (share, line) in sorted(found.items())]

    @F.pandas_udf("n_words long, places array<struct<label: string, word: long>>, "
                  "notices array<struct<label: string, containment: double, line: long>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([look(text) for text in texts], columns=["n_words", "places", "notices"])

    return scanned(text)
