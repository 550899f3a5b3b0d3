"""URL filters with a cascade of Bloom filters.

The first filter holds the listed keys. Checked against every key of the corpus,
it lets some unlisted keys through; the second filter holds those. The listed
keys that the second filter wrongly claims go into the third, and so on until
none are left. A key's verdict is then exact for every key of the corpus: find
the first filter without it, and see whether that is an even or an odd one.

The first filter's rate of false positives is set so that it lets through about as many
keys as are listed. All filters together thus need a few bytes for each listed
key, however many keys the corpus has, and travel inside the plan as constants.
Looking a key up needs no join.

A null key is never listed. With an empty list nothing is listed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage

WORD_BITS = 64


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    """The bits that stand for a key in one filter."""
    return [F.pmod(F.xxhash64(key, F.lit(1000 * level + i)), F.lit(bits)) for i in range(hashes)]


def _build(keys: DataFrame, level: int, n: int, rate: float) -> tuple[DataFrame, int, int]:
    """A one-row frame with the filter of ``n`` keys as an array of 64-bit words, its bits and hashes."""
    bits = WORD_BITS * math.ceil(max(1, n) * math.log(1 / rate) / math.log(2) ** 2 / WORD_BITS)
    hashes = max(1, round(math.log(1 / rate) / math.log(2)))
    place = F.explode(F.array(*_positions(F.col("key"), level, bits, hashes))).alias("place")
    words = (keys.select(place).groupBy(F.floor(F.col("place") / WORD_BITS).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(place % {WORD_BITS} as int))")).alias("bits")))
    every = keys.sparkSession.range(bits // WORD_BITS).join(words, F.col("id") == F.col("word"), "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return cut_lineage(every.agg(in_order.getField("bits").alias("filter"))), bits, hashes


def _claims(filter_words: Column, key: Column, level: int, bits: int, hashes: int) -> Column:
    """Whether a filter says that it holds a key."""
    return reduce(Column.__and__, [
        F.getbit(F.get(filter_words, F.floor(place / WORD_BITS).cast("int")), F.pmod(place, F.lit(WORD_BITS)).cast("int")) == 1
        for place in _positions(key, level, bits, hashes)])


class FilterCascade:
    """Exact membership in a list for all keys of a universe, as a column expression.

    ``keys`` has ``key`` (distinct, not null) for every key that will be looked
    up and ``listed``, true for the keys of the list.
    """

    def __init__(self, keys: DataFrame) -> None:
        self.spark: SparkSession = keys.sparkSession
        self.levels: list[tuple[DataFrame, int, int]] = []
        keys = cut_lineage(keys)
        counts = {row.listed: row.n for row in keys.groupBy("listed").agg(F.count("*").alias("n")).collect()}
        held, others = counts.get(True, 0), counts.get(False, 0)
        inside, outside = keys.where("listed"), keys.where("not listed")
        rate = min(0.5, held / max(1, others))
        while held:
            level = len(self.levels)
            self.levels.append(_build(inside, level, held, rate))
            # The keys to tell apart next: those that this filter claims wrongly, against those that it holds.
            wrong = cut_lineage(outside.where(self._claimed(F.col("key"), level)))
            inside, outside, held, rate = wrong, inside, wrong.count(), 0.5

    def _claimed(self, key: Column, level: int) -> Column:
        words, bits, hashes = self.levels[level]
        return _claims(words.scalar(), key, level, bits, hashes)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; false for null."""
        held = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            held = F.when(self._claimed(key, level), held).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(key.isNotNull() & held, F.lit(False))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (like ``example.net/en/``) for the host or a parent domain and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found
