"""Quality rules: a decision list learned from labelled statistics of texts.

Sequential covering learns one rule at a time. A rule is a conjunction of
thresholds on the statistics. It grows by the threshold that best separates
bad texts from good ones, is pruned on rows held back from growing, and the
rows that it covers are set aside before the next rule is learned. The list
ends when no rule is precise enough. It is emitted as one ordered ``CASE``
expression, so applying it is a plain projection.

Statistics of a null or empty text are all 0. Without labels of both kinds the
list is empty, and an empty list keeps every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is it at least the threshold, threshold) that marks a text as bad."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, row: dict[str, float]) -> bool:
        return all((row[name] >= at) == above for name, above, at in self.conditions)

    def column(self) -> Column:
        return reduce(Column.__and__, [F.col(name) >= at if above else F.col(name) < at for name, above, at in self.conditions])

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>=' if above else '<'} {at:g}" for name, above, at in self.conditions)


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Adds counts of words, their characters, symbols, repeated lines and words in repeated five-word windows."""
    def has_word(line: Column) -> Column:
        return F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0

    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == F.get("_sorted", j)["h"], F.lit(False))

    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(value, "\n"), has_word)
    split = docs.withColumns({"_words": words, "_lines": lines, "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long")})
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word))})
    starts = F.when(F.size("_hashes") >= WINDOW, F.sequence(F.lit(0), F.size("_hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = hashed.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])))
    # Most texts repeat no window: only the others sort theirs to find equal neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    in_order = windows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, i: same(i, i - 1) | same(i, i + 1))
    found = in_order.withColumn("_starts", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.transform(twice, lambda x: x["i"]))))
    # Each repeated window adds the words that the repeated window before it does not hold.
    added = F.transform("_starts", lambda start, i: F.least(F.lit(WINDOW), F.coalesce(start - F.get("_starts", i - 1), F.lit(WINDOW))))
    covered = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return (found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts"))


def _precision(rule: Rule, rows: Sequence[tuple[dict, bool]]) -> tuple[float, int]:
    """Laplace-corrected share of bad rows among those covered, and their number."""
    covered = [bad for row, bad in rows if rule.covers(row)]
    return (sum(covered) + 1) / (len(covered) + 2), sum(covered)


def _grow(rows: Sequence[tuple[dict, bool]], names: Sequence[str], most_conditions: int, cuts: int) -> Rule:
    """Adds the threshold with the best gain until the rule covers bad rows only."""
    conditions: tuple = ()
    while len(conditions) < most_conditions and any(not bad for _, bad in rows):
        best, base = None, sum(bad for _, bad in rows) / max(1, len(rows))
        for name in names:
            values = sorted({row[name] for row, _ in rows})
            for at in {values[i * (len(values) - 1) // cuts] for i in range(1, cuts + 1)}:
                above = [bad for row, bad in rows if row[name] >= at]
                n_bad, n = sum(bad for _, bad in rows), len(rows)
                for side, hits, total in ((True, sum(above), len(above)), (False, n_bad - sum(above), n - len(above))):
                    if total and hits and 0 < total < n:
                        gain = hits * (hits / total - base)
                        best = max(best or (0, "", True, 0.0), (gain, name, side, at))
        if not best or best[0] <= 0:
            break
        conditions += (best[1:],)
        rows = [(row, bad) for row, bad in rows if Rule((best[1:],)).covers(row)]
    return Rule(conditions)


def learn(rows: Sequence[tuple[dict, bool]], names: Sequence[str], precision: float = 0.9, least_bad: int = 5,
          most_rules: int = 10, most_conditions: int = 4, cuts: int = 32) -> list[Rule]:
    """A decision list for bad rows from (statistics, is it bad), a third of which only prune and judge rules."""
    grow, prune = [x for i, x in enumerate(rows) if i % 3], [x for i, x in enumerate(rows) if i % 3 == 0]
    rules: list[Rule] = []
    while len(rules) < most_rules and sum(bad for _, bad in grow) >= least_bad:
        rule = _grow(grow, names, most_conditions, cuts)
        # Drop final conditions as long as the rule does not lose precision on the rows held back.
        while len(rule.conditions) > 1 and _precision(shorter := Rule(rule.conditions[:-1]), prune) >= _precision(rule, prune):
            rule = shorter
        if not rule.conditions or _precision(rule, prune)[0] < precision:
            break
        rules.append(rule)
        grow, prune = ([x for x in part if not rule.covers(x[0])] for part in (grow, prune))
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """Number of the first rule that marks a text as bad, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.column(), F.lit(number)).otherwise(found)
    return found
