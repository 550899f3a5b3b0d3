"""Exact Jaccard join of documents on their word shingles.

Documents are the rows and shingles the columns of a sparse 0/1 matrix; two
documents link when the product of their rows is large enough for their sizes.
The product is never formed in full. From the sizes follows how many shingles
two linked documents can differ in. The columns are dealt into more blocks than
that, so linked documents agree completely in at least one block:

1. Documents with equal sets become one row.
2. Each row gives a hash for each of its column blocks. Hashes that several rows
   share are found block by block, in bulk.
3. In every group of rows that share a hash, all are multiplied with the most
   connected one, and links make components.
4. Only rows of one group that are still in different components are compared
   further.

Before any product, parity sketches give a lower bound of how many shingles two
rows differ in; most pairs end there. Every pair that could link is either
multiplied in full or already in one component, so components are exact.

A null or empty text has no shingles and links with nothing. Repeated rows link
with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage, scratch
from uploadpulse.llm.components import components
from uploadpulse.llm.shingles import mix, shingle_sets

#: How many more column blocks agree than the one that is needed. Rows with more empty blocks than this also match on those.
SPARE = 4
SKETCH_WORDS = 4
HASHES_PER_BLOCK = 2_000_000
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def most_different(total: int, percent: int) -> int:
    """In how many shingles two sets of ``total`` together can differ and still reach ``percent`` of similarity."""
    return (100 - percent) * total // (100 + percent)


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Largest sizes of consecutive classes. Sets that link are in the same or in neighbouring classes."""
    tops, size = [], 1
    while not tops or tops[-2 if len(tops) > 1 else -1] < largest or len(tops) < 2:
        tops.append(size * 100 // percent)
        size = tops[-1] + 1
    return np.array(tops)


def block_hashes(row: np.ndarray, tops: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each column block of a sorted row, as a member of its own size class and of the next one."""
    own, found, mixed = int(np.searchsorted(tops, len(row))), [], mix(row)
    high = row >> np.uint64(32)
    for level in (own, own + 1):
        different = most_different(2 * int(tops[level]), percent)
        if not different:
            continue  # equal sets only, and those are one row already
        blocks = different + 1 + SPARE
        block = (high * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        sums, numbers = np.add.reduceat(mixed, starts), block[starts]
        if blocks - len(starts) > SPARE:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), numbers, assume_unique=True)
            sums, numbers = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([numbers, empty])
        found.append(mix(sums ^ mix(numbers + np.uint64(level << 32) + np.uint64(1))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def sketch(row: np.ndarray, words: int) -> np.ndarray:
    """Parity of the shingles in each of 64 bins a word: rows differ in at least as many shingles as sketches do in bits."""
    odd = np.bincount((row & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit integers for each part."""
    ends = np.cumsum([0] + [len(part) for part in parts]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *parts]))


def set_name(row: np.ndarray) -> int | None:
    """A hash of a whole set; None for an empty one."""
    return int(mix(mix(row).sum(keepdims=True)).view(np.int64)[0]) if len(row) else None


def shingle_rows(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """For each document: ``n`` shingles, a hash of the whole set (``row``; null if empty), its sketches and block hashes.

    The ``fine`` sketch grows with the set, so it also tells long texts apart.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), width)
            tops = size_classes(max(map(len, sets), default=1), percent)
            full = [bool(len(row)) for row in sets]
            sketches = np.array([sketch(row, SKETCH_WORDS) for row in sets], np.int64).reshape(-1, SKETCH_WORDS)
            fine = [sketch(row, max(SKETCH_WORDS, 1 << (len(row) // 128).bit_length())) for row in sets]
            whole = [set_name(row) for row in sets]
            hashes = [block_hashes(row, tops, percent).tobytes() if some else b"" for row, some in zip(sets, full, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(row) for row in sets], pa.int64()), pa.array(whole, pa.int64()),
                 *[pa.array(sketches[:, i]) for i in range(SKETCH_WORDS)], list_array(fine), pa.array(hashes, pa.binary())],
                ["key", "n", "row", *SKETCH, "fine", "hashes"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"key {kind}, n long, row long, {', '.join(f'{s} long' for s in SKETCH)}, fine array<long>, hashes binary")


def shared_hashes(rows: DataFrame, blocks: int) -> DataFrame:
    """``hash``, ``row`` and the number of ``members`` for block hashes that at least two different rows have.

    Similar rows agree in many blocks. Of all hashes that the very same rows
    share, one is enough to bring these rows together. Hashes are dealt into so
    many ``blocks`` that 32 more bits tell those of one block apart.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            packed = [np.frombuffer(batch.column(1)[int(i)].as_py(), np.uint64) for i in first]
            hashes = np.concatenate([np.zeros(0, np.uint64), *packed])
            owners = np.repeat(names, [len(x) for x in packed])
            place = (hashes % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            starts = np.searchsorted(place[order], np.arange(blocks + 1))
            hashes, owners = (hashes[order] // np.uint64(blocks)).astype(np.uint32), owners[order]
            used = [i for i in range(blocks) if starts[i] < starts[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([hashes[starts[i]:starts[i + 1]].tobytes() for i in used], pa.binary()),
                 pa.array([owners[starts[i]:starts[i + 1]].tobytes() for i in used], pa.binary())], ["block", "hashes", "owners"])

    def match(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        same = hashes[1:] == hashes[:-1]
        grouped = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        hashes, owners = hashes[grouped], owners[grouped]
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order]
        fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])])[: len(hashes)]
        hashes, owners = hashes[fresh], owners[fresh]
        _, starts, members = np.unique(hashes, return_index=True, return_counts=True)
        # Two sums over the rows of each hash name its group.
        sums = [np.add.reduceat(mix(owners.view(np.uint64) + np.uint64(i)), starts) if len(starts) else np.zeros(0, np.uint64) for i in (1, 2)]
        kept = np.zeros(len(starts), bool)
        kept[np.unique(np.stack([*sums, members.astype(np.uint64)]), axis=1, return_index=True)[1]] = True
        kept &= members > 1
        of_row = np.repeat(kept, members)
        names = (int(table["block"][0].as_py()) << 32) + hashes[of_row].astype(np.int64)
        return pa.table({"hash": names, "row": owners[of_row], "members": np.repeat(members, members)[of_row].astype(np.int64),
                         **{f"rows{i}": np.repeat(x.view(np.int64), members)[of_row] for i, x in enumerate(sums)}})

    dealt = rows.select("row", "hashes").mapInArrow(deal, "block int, hashes binary, owners binary")
    found = cut_lineage(dealt.groupBy("block").applyInArrow(match, "hash long, row long, members long, rows0 long, rows1 long"))
    # The same group can also come from several blocks.
    return found.groupBy("members", "rows0", "rows1", "row").agg(F.min("hash").alias("hash")).select("hash", "row", "members")


def _could_link(a: str, b: str, percent: int) -> Column:
    """Whether two rows can link by their sizes and sketches (struct columns)."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH])
    sizes = (F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent)
    return sizes & (differ * (100 + percent) <= total * (100 - percent))


def _fine_sketches_allow(pairs: DataFrame, about: DataFrame, percent: int) -> DataFrame:
    """The pairs that can still link by their fine sketches.

    Lengths are powers of two. If one sketch is twice as long as the other, its
    halves are folded into one.
    """
    one, other = (about.select(F.col("row").alias(f"{x}_row"), F.col("n").alias(f"{x}_n"), F.col("fine").alias(x)) for x in ("one", "other"))
    shorter = F.size("one") <= F.size("other")
    short, long = F.when(shorter, F.col("one")).otherwise(F.col("other")), F.when(shorter, F.col("other")).otherwise(F.col("one"))
    bits = F.transform("short", lambda word, i: F.bit_count(
        word.bitwiseXOR(F.get("long", i)).bitwiseXOR(F.coalesce(F.get("long", i + F.size("short")), F.lit(0)))))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (pairs.join(one, F.col("a") == F.col("one_row")).join(other, F.col("b") == F.col("other_row"))
            .select("a", "b", (F.col("one_n") + F.col("other_n")).alias("total"), short.alias("short"), long.alias("long"))
            .where(differ * (100 + percent) <= F.col("total") * (100 - percent)).select("a", "b"))


def _verified(pairs: DataFrame, about: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a`` and ``b``) whose full rows have a large enough product.

    Full rows are built again from the text of one document each, and only for
    rows that are in a pair. Pairs are written first, so that Spark knows their
    size and moves texts only if there are too many pairs to send around.
    """
    def full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), width), strict=True)
            # A repeated key can also bring the text of another row.
            right = [(name, row.view(np.int64)) for name, row in found if set_name(row) == name]
            yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in right], pa.int64()), list_array([row for _, row in right])], ["row", "shingles"])

    with scratch(pairs.sparkSession) as write:
        pairs = write(_fine_sketches_allow(pairs, about, percent))
        needed = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
        keys = write(about.select("key", "row").join(needed, "row", "left_semi"))
        sets = write(texts.join(keys, "key").select("row", "text").mapInArrow(full_sets, "row long, shingles array<long>"))
        one, other = (sets.select(F.col("row").alias(f"{x}_row"), F.col("shingles").alias(f"{x}_set")) for x in ("one", "other"))
        common = F.size(F.array_intersect("one_set", "other_set"))
        union = F.size("one_set") + F.size("other_set") - common
        return cut_lineage(pairs.join(one, F.col("a") == F.col("one_row")).join(other, F.col("b") == F.col("other_row"))
                           .where(common * 100 >= union * percent).select("a", "b"))


def _apart(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows of one group that are in different components and could link by size and sketch.

    Of two such rows, at least one is outside the component of the group's
    most connected row. Only these few are compared with the whole group, and
    the comparison is part of the join, so pairs that fail are never emitted.
    """
    groups = groups.select("hash", "row", "component", "popularity", "me")
    mains = groups.groupBy("hash").agg(F.max_by("component", F.struct("popularity", "row")).alias("main"),
                                       F.min("component").alias("least"), F.max("component").alias("most"))
    outside = (groups.join(mains.where("least <> most"), "hash").where("component <> main")
               .select(F.col("hash").alias("of"), F.col("component").alias("own"), F.col("me").alias("one")))
    differ = (F.col("hash") == F.col("of")) & (F.col("component") != F.col("own")) & _could_link("one", "me", percent)
    return (outside.join(groups.drop("popularity"), differ)
            .select(F.least("one.row", "row").alias("a"), F.greatest("one.row", "row").alias("b")).distinct())


def jaccard_components(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that a document reaches by links, for every document."""
    rows = cut_lineage(shingle_rows(docs, key, text, width, percent))
    with scratch(docs.sparkSession) as write:
        filled = rows.where("row is not null")
        total = filled.agg(F.sum(F.length("hashes"))).first()[0] or 0
        shared = write(shared_hashes(filled, max(8, total // 8 // HASHES_PER_BLOCK)))

        # One entry for each row that shares a hash, with one document that has it.
        popular = shared.groupBy("row").agg(F.sum("members").alias("popularity"))
        about = write(filled.groupBy("row").agg(F.min_by(F.struct("key", "n", *SKETCH, "fine"), "key").alias("d")).join(popular, "row")
                      .select("row", "popularity", "d.*"))
        texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

        facts = F.struct("row", "n", *SKETCH)
        members = shared.select("hash", "row").join(about.drop("key", "fine"), "row")
        hubs = members.groupBy("hash").agg(F.max_by(facts, F.struct("popularity", "row")).alias("hub"))
        grouped = write(members.join(hubs, "hash").withColumn("me", facts))
        tried = (grouped.where("row <> hub.row").where(_could_link("me", "hub", percent))
                 .select(F.least("row", "hub.row").alias("a"), F.greatest("row", "hub.row").alias("b")).distinct())
        links = _verified(tried, about, texts, width, percent)

        first = components(links)
        labelled = (grouped.join(first, F.col("row") == F.col("node"), "left")
                    .withColumn("component", F.coalesce("component", "row")).drop("node"))
        more = _verified(_apart(labelled, percent), about, texts, width, percent)

        labels = components(links.union(more))

    named = (rows.select("key", "n", "row").join(labels, F.col("row") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "row")).drop("node", "row"))
    # Components are named after rows so far; each takes the smallest key among its documents.
    least = named.where("component is not null").groupBy(F.col("component").alias("of")).agg(F.min("key").alias("least"))
    return (named.join(least, F.col("component") == F.col("of"), "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id")))
