"""Conversation repair against a search through all repairs. The conversations are made up for these tests."""

import hashlib
import random
from functools import lru_cache

from uploadpulse.llm import queries

WHITE_SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, place string"
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults(rows):
    """Rows in order with their first fault."""
    seen, marked = set(), []
    for _, role, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode())):
        rest = text.strip(WHITE_SPACE)
        marked.append((role, text, "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else ""))
        seen.add((role, text))
    return marked


def cheapest(marked):
    """Cost, edits and lines of the best repair, by trying every edit of every turn."""
    @lru_cache(None)
    def go(i, last, inserted):
        found, role = [], DUE[last]
        if i == len(marked) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 2:
            cost, edits, lines = go(i, role[0], inserted + 1)
            found.append((cost + 2, "I" + edits, (f"{role}:", *lines)))
        if i < len(marked):
            own, text, fault = marked[i]
            cost, edits, lines = go(i + 1, last, 0)
            found.append((cost + 3, "D" + edits, lines))
            if fault not in ("blank", "duplicate"):
                cost, edits, lines = go(i + 1, role[0], 0)
                extra = fault == "truncated"
                found.append((cost + 2 + extra, "R" + edits, (f"{role}:{text}", *lines)))
                if own[:1] == role[0] or not last and own[:1] == "s":
                    cost, edits, lines = go(i + 1, own[0], 0)
                    found.append((cost + extra, "K" + edits, (f"{own}:{text}", *lines)))
        return min(found, default=(1000, "", ()))

    return go(0, "", 0)


def report(rows):
    marked = faults(rows)
    turns = [row[0] for row in rows if row[0] is not None]
    cost, edits, lines = cheapest(tuple(marked))
    kinds = [fault for _, _, fault in marked]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, kinds.count("blank"), kinds.count("duplicate"), kinds.count("truncated"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "", " \n", "cut off", "Why? ", "é?\t", "x" * 5000 + "."]
    conversations = {i: [(rng.choice([None, *range(12)]), rng.choice(roles[:2] * 4 + roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(150)}
    conversations[150] = [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(300)]
    conversations[151] = conversations[0] * 3  # repeated rows
    rows = [(i, *row, "a column of the same name as one inside") for i, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    listed = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in queries.repaired_conversations(turns, listed).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: report(turns) for i, turns in conversations.items()}


def test_nulls(spark):
    # Without a conv_id, role, turn or text.
    rows = [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hi."), (7, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: (row.blank, row.cost, row.audit) for row in queries.repaired_conversations(turns, turns).collect()}
    assert found == {None: (0, 0, "KK"), 7: (1, 3, "D")}


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert queries.repaired_conversations(empty, empty).collect() == []
