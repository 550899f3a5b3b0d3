"""Finds passages that occurred before, wherever in a line they start or end.

A passage is a run of ``size`` words; white space between them does not count.

1. Of the first words of each run, the one with the smallest hash is the run's
   anchor (winnowing). Equal runs have their anchor at the same word. Anchors
   whose next words stand nowhere else are dropped.
2. Only runs around the other anchors are hashed in full, one for each word that
   they start at, so a repeated passage is found up to its first and last word.
3. The first occurrence (by key, then position) stays.

Of equal texts only the first takes part, as its passages are those of all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import WORD

WHITE = r"[\x20\x09-\x0D]"
#: An anchor is one of this many words (a power of two).
CHOICE = 32
#: Bits for the position of a word; the others hold its hash.
PLACE_BITS = 28


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), WHITE + "+")


def _anchors(docs: DataFrame, size: int) -> DataFrame:
    """``doc``, ``same`` (a hash of the text), ``at`` and ``next`` (a hash of the words from there on) of every anchor."""
    rows = docs.select("doc", F.xxhash64("text").alias("same"), _words(F.col("text")).alias("words")).where(F.size("words") >= size)
    rows = rows.withColumn("least", F.transform("words", lambda word, at: F.shiftleft(F.xxhash64(word), PLACE_BITS).bitwiseOR(at.cast("long"))))
    step = 1
    while step < CHOICE:  # the least of 2, 4, 8... words from each word on
        rows = rows.withColumn("least", F.zip_with("least", F.slice("least", step + 1, F.size("least")), lambda a, b: F.least(a, b)))
        step *= 2
    chosen = F.array_distinct(F.slice("least", 1, F.size("words") - size + 1))
    rows = rows.select("doc", "same", "words", F.transform(chosen, lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")).alias("chosen"))
    found = F.transform("chosen", lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("words", at + 1, F.lit(size - CHOICE + 1))).alias("next")))
    return rows.select("doc", "same", F.inline(found))


def repeated_passages(docs: DataFrame, key: str, text: str, size: int, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc`` and ``starts``, the numbers of the words at which a run of ``size`` words starts that occurred before.

    ``write`` stores a table that is read several times and gives it back.
    """
    if size < CHOICE:
        raise ValueError(f"passages need at least {CHOICE} words")
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    anchors = write(_anchors(docs, size))
    copies = (anchors.groupBy("same").agg(F.min("doc").alias("original"), F.max("doc").alias("latest"))
              .where("original <> latest").select("same", "original"))
    anchors = anchors.join(copies, "same", "left").where("original is null or doc = original").select("doc", "at", "next")
    shared = anchors.groupBy("next").agg(F.count("*").alias("n")).where("n > 1").select("next")
    near = write(anchors.join(shared, "next").groupBy(F.col("doc").alias("of")).agg(F.collect_set("at").alias("anchors")))

    rows = (docs.join(near, F.col("doc").eqNullSafe(F.col("of"))).select("doc", "anchors", _words(F.col("text")).alias("words"))
            .where(F.size("words") >= size).select("doc", "anchors", F.transform("words", lambda word: F.xxhash64(word)).alias("words")))
    around = F.transform("anchors", lambda at: F.sequence(F.greatest(at - (CHOICE - 1), F.lit(0)), at))
    starts = F.filter(F.array_distinct(F.flatten(around)), lambda at: at <= F.size("words") - size)
    rows = rows.withColumn("starts", starts)
    runs = write(rows.select("doc", F.inline(F.transform("starts", lambda at: F.struct(
        at.alias("start"), F.xxhash64(F.slice("words", at + 1, F.lit(size))).alias("content"))))))
    place = F.struct("doc", "start")
    # Written first, so that Spark can split the rows of a very common run in the join.
    origins = write(runs.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest").drop("latest"))
    return runs.join(origins, "content").where(place > F.col("origin")).groupBy("doc").agg(F.array_sort(F.collect_set("start")).alias("starts"))


def without_passages(text: Column, starts: Column, size: int) -> Column:
    """The text without the runs of ``size`` words that start at the sorted ``starts``. Every line break stays."""
    def let(value: Column, then) -> Column:
        return F.transform(F.array(value), then)[0]

    def cut(words: Column, starts: Column) -> Column:
        # Runs that touch are one: it begins at a head and ends after a tail.
        heads = F.filter(starts, lambda at, i: (i == 0) | (at - F.get(starts, i - 1) > size))
        tails = F.filter(starts, lambda at, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) - at > size))
        ends = F.concat(F.array(F.lit(0)), F.transform(tails, lambda at: at + size))

        def joined(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(words, start + 1, end - start), "")

        return let(ends, lambda ends: F.concat(
            F.array_join(F.transform(heads, lambda head, i: F.concat(
                joined(F.get(ends, i), head), F.regexp_replace(joined(head, F.get(ends, i + 1)), "[^\n]+", ""))), ""),
            joined(F.element_at(ends, -1), F.size(words))))

    # Each word with the white space after it, the first one also with that before it.
    return let(F.regexp_extract_all(text, F.lit(f"{WHITE}*{WORD}{WHITE}*"), F.lit(0)), lambda words: cut(words, starts))
