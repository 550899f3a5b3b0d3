"""Removes runs of lines that occurred before, in the same text or in another one.

A repeated run counts when it has at least ``min_words`` words. Lines are
hashed. From each line on, the shortest run with that many words is a window;
the smallest line hash in it is the window's fingerprint (winnowing). Any two
equal runs of that size hold an equal window, so they are guaranteed to share a fingerprint.

1. Windows whose fingerprint stands at one place only are dropped.
2. The others are matched by their whole content, both those that reach forward
   from a line and those that reach back from it. Together they extend a match to
   both ends of the repeated run.
3. The first occurrence (by key, then position) stays; later ones are deleted.

Passages of ``passage_words`` words or more are also deleted where they start or
end inside a line (see ``passages``); the other words of such lines stay.

Everything is DataFrame expressions, and what is shuffled is one small row for
each window. Lines without a word never count and stay, unless the run around
them goes. A null text stays null. Repeated rows with one key count as one
document. Rows with a null key are compared, but never changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import WORD, cut_lineage, scratch
from uploadpulse.llm.passages import repeated_passages, without_passages


def _window(lines: Column, min_words: int) -> Column:
    """Of lines in order, the shortest run from the first with ``min_words`` words: words, content hash, fingerprint, last line."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).cast("long").alias("content"), F.lit(2**63 - 1).alias("fingerprint"), F.lit(-1).alias("last"))

    def take(run: Column, line: Column) -> Column:
        longer = F.struct((run["words"] + line["words"]).alias("words"), F.xxhash64(run["content"], line["hash"]).alias("content"),
                          F.least(run["fingerprint"], line["hash"]).alias("fingerprint"), line["at"].alias("last"))
        return F.when(run["words"] >= min_words, run).otherwise(longer)

    return F.aggregate(lines, start, take)


def _windows(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """``doc``, ``first`` and ``last`` line, ``fingerprint`` and ``content`` of every window that is long enough."""
    numbered = F.transform(F.split(text, "\n"), lambda line, at: F.struct(
        at.cast("int").alias("at"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    lines = docs.select(F.col(key).alias("doc"), F.filter(numbered, lambda line: line["words"] > 0).alias("lines"))
    # Every line has a word, so a window never has more than min_words lines.
    ahead = F.transform("lines", lambda line, i: F.struct(
        line["at"].alias("from"), F.lit(True).alias("forward"), _window(F.slice("lines", i + 1, F.lit(min_words)), min_words).alias("run")))
    back = F.transform("lines", lambda line, i: F.struct(
        line["at"].alias("from"), F.lit(False).alias("forward"),
        _window(F.reverse(F.slice("lines", F.greatest(i + 2 - min_words, F.lit(1)), F.least(i + 1, F.lit(min_words)))), min_words).alias("run")))
    return (lines.select("doc", F.explode(F.concat(ahead, back)).alias("w")).where(F.col("w.run.words") >= min_words)
            .select("doc", "w.forward", F.least("w.from", "w.run.last").alias("first"), F.greatest("w.from", "w.run.last").alias("last"),
                    "w.run.fingerprint", "w.run.content"))


def repeated_runs(docs: DataFrame, key: str, text: str, min_words: int, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc``, ``first`` and ``last`` line of every window that occurred before. ``write`` is as in :func:`repeated_passages`."""
    windows = write(_windows(docs, key, text, min_words))
    place = F.struct("doc", "first")
    # Windows of one text often share a fingerprint: content tells whether it stands at several places.
    repeated = (windows.groupBy("fingerprint", "forward").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                .where("a <> b").select("fingerprint", "forward"))
    near = windows.join(repeated, ["fingerprint", "forward"])
    origins = near.groupBy("content", "forward").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest")
    return near.join(origins.drop("latest"), ["content", "forward"]).where(place > F.col("origin")).select("doc", "first", "last")


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10, passage_words: int = 50) -> DataFrame:
    """The documents without repeated runs and passages in ``text``, and ``n_removed_lines``, the number of lines taken out whole (a column of that name is replaced)."""
    lines = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    with scratch(docs.sparkSession) as write:
        with scratch(docs.sparkSession) as write_windows:  # these are gone from storage before passages are written
            gone = write(repeated_runs(docs, key, text, min_words, write_windows).groupBy("doc").agg(lines.alias("_gone")))
        cuts = repeated_passages(docs, key, text, passage_words, write).withColumnRenamed("starts", "_cuts")
        gone = cut_lineage(gone.join(cuts, "doc", "full").withColumnRenamed("doc", "_doc"))
    # Packed in one column, the documents may have columns of any name.
    packed = docs.select(F.struct("*").alias("row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    # Cuts keep all line breaks, so lines keep their numbers. A line that a cut leaves without a word goes.
    pairs = F.arrays_zip(F.split("_text", "\n").alias("old"), F.split(without_passages(F.col("_text"), F.col("_cuts"), passage_words), "\n").alias("new"))
    left = F.when(F.col("_cuts").isNull(), F.split("_text", "\n")).otherwise(F.transform(
        pairs, lambda line: F.when(line["old"] == line["new"], line["old"]).when(line["new"].rlike(WORD), F.rtrim(line["new"]))))
    rest = F.filter(left, lambda line, at: line.isNotNull() & ~F.coalesce(F.array_contains("_gone", at.cast("int")), F.lit(False)))
    found = packed.join(gone, F.col("_key") == F.col("_doc"), "left").withColumn("_rest", F.when(F.col("_doc").isNotNull(), rest))
    new_text = F.when(F.col("_rest").isNull(), F.col("_text")).otherwise(F.array_join("_rest", "\n"))
    return found.select(*[new_text.alias(text) if name == text else F.col("row").getField(name).alias(name) for name in docs.columns if name != "n_removed_lines"],
                        F.coalesce(F.size(F.split("_text", "\n")) - F.size("_rest"), F.lit(0)).cast("long").alias("n_removed_lines"))
