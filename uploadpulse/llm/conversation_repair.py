"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or pairs of a user's and an assistant's turn after
at most one system turn. Turns may be kept (cost 0), given to the user or the
assistant (2) or deleted (3), and empty turns of either may be inserted (2). Blank and
repeated turns must go; a cut-off turn that stays costs 1 more. Of several cheapest
repairs the one whose edits (D, I, K, R in order) come first in ASCII is taken.

Every turn becomes one character, its role and fault, and a conversation the word of
these: its signature. All signatures share one automaton, minimised from the end:
a node is a suffix, whichever conversations end in it. For each node and each state of
the grammar the cheapest cost to go and the next edit of the best repair are worked out once. Sorted by
their reversed text, signatures with a common suffix stand together, so a task holds only the
nodes of one signature at a time. Parts of the sorted list go to different tasks.

Turns go by their order column, nulls first, then by role and text. Null roles and texts
count as empty; a null conversation key is a conversation of its own. A conversation's texts
are never gathered in one row; its signature, one character a turn, is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What the grammar has read: nothing, a system turn, a user's turn, a whole pair.
START, SYSTEM, USER, PAIR = range(4)
#: The role that may come next in each state, and the state that it leads to. At the start a system turn may come too.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", PAIR), PAIR: ("u", USER)}
RESTORED = {"u": "user", "a": "assistant"}
DROPPED = "x"
#: For each state, the cost and the first edit of the best repair where no turn is left.
END = ((0, ""), (4, "I"), (2, "I"), (0, ""))

Node = tuple[tuple[int, str], ...]


def node_before(turn: str, after: Node) -> Node:
    """The cost to go and the next edit in each state, from a turn and the node after it."""
    role, cut_off = turn.lower(), turn.isupper()
    best = []
    for state, (due, follows) in NEXT.items():
        choices = [(after[state][0] + 3, "D")]
        if role != DROPPED:
            if role == due:
                choices.append((after[follows][0] + cut_off, "K"))
            elif role == "s" and state == START:
                choices.append((after[SYSTEM][0] + cut_off, "K"))
            choices.append((after[follows][0] + 2 + cut_off, "R"))
        best.append(min(choices))
    # An inserted turn leads to another state of the same node. Two in a row come back to a state that costs less.
    for _ in range(2):
        best = [min(best[state], (best[NEXT[state][1]][0] + 2, "I")) for state in NEXT]
    return tuple(best)


def best_edits(signature: str, nodes: list[Node]) -> str:
    """Follows the best edits from the start. ``nodes`` holds the node of each suffix, the empty one first."""
    edits, state, left = [], START, len(signature)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit != "D":
            state = SYSTEM if edit == "K" and signature[-left] in "sS" else NEXT[state][1]
        left -= edit != "I"
    return "".join(edits)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before, nodes = "", [END]
    for batch in batches:
        found = []
        for backwards in batch.column(0).to_pylist():
            shared = 0
            for a, b in zip(before, backwards):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1:]
            for turn in backwards[shared:]:
                nodes.append(node_before(turn, nodes[-1]))
            before = backwards
            found.append((backwards[::-1], nodes[-1][START][0], best_edits(backwards[::-1], nodes)))
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                         ["signature", "cost", "audit"])


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """The cost and edits (``audit``) of every distinct signature."""
    backwards = signatures.select(F.reverse("signature").alias("backwards")).distinct()
    return backwards.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(_solve, "signature string, cost long, audit string")


def mark_turns(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """Every turn with its place from 1 and first fault: conversation, place, turn, role, text, fault (``blank``, ``duplicate``, ``truncated`` or null)."""
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).repartition("conversation")
    in_order = [F.asc_nulls_first("turn"), "role", "text"]
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("place", F.row_number().over(Window.partitionBy("conversation").orderBy(*in_order)))
            .withColumn("copy", F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")))
            .select("conversation", "place", "turn", "role", "text", fault.alias("fault")))


def _signatures(marked: DataFrame) -> DataFrame:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    turn = (F.when(F.col("fault").isin("blank", "duplicate"), DROPPED).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    in_order = F.array_sort(F.collect_list(F.struct("place", turn.alias("turn"))))
    return marked.groupBy("conversation").agg(F.array_join(F.transform(in_order, lambda x: x["turn"]), "").alias("signature"))


def repair(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs the conversations of :func:`mark_turns` and explains how.

    Returns one row for each conversation (conversation, cost, audit) and the turns of the repaired
    ones (conversation, place, role, text), with places from 1.
    """
    signatures = _signatures(marked)
    solved = cut_lineage(signatures.join(solve_signatures(signatures), "signature").select("conversation", "cost", "audit"))
    edits = solved.select("conversation", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    so_far = Window.partitionBy("conversation").orderBy("step")
    placed = (edits.withColumn("source", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)))
              .where("edit <> 'D'").withColumn("place", F.row_number().over(so_far)))
    kept = marked.select(F.col("conversation").alias("of"), F.col("place").alias("source_place"), "role", "text")
    joined = placed.join(kept, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("source") == F.col("source_place")), "left")
    # After a system turn the first pair starts one place later.
    leads = F.max((F.col("place") == 1) & (F.col("edit") == "K") & F.col("role").startswith("s")).over(Window.partitionBy("conversation"))
    due = F.when((F.col("place") - leads.cast("int")) % 2 == 1, RESTORED["u"]).otherwise(RESTORED["a"])
    turns = joined.select("conversation", "place", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    return solved, turns


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digests(done, batch.schema.field(0).type)
        kind = batch.schema.field(0).type
    if digest is not None:
        yield _digests([(current, digest.hexdigest())], kind)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], kind), pa.array([x for _, x in done], pa.string())], ["conversation", "sha256"])


def text_hashes(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines (conversation, sha256), taken turn by turn."""
    lines = turns.select("conversation", F.concat_ws(":", "role", "text").alias("line"), "place")
    kind = turns.schema["conversation"].dataType.simpleString()
    return (lines.repartition("conversation").sortWithinPartitions("conversation", "place").drop("place")
            .mapInArrow(_hashed, f"conversation {kind}, sha256 string"))
