"""Removal of repeated runs of lines against a plain search for runs that occurred before."""

import random

from uploadpulse.llm.line_dedup import remove_repeated_runs
from uploadpulse.session import work_root
from uploadpulse.sources.table_set import Storage


def expected(docs, min_words):
    """Texts without lines of any run of ``min_words`` words or more that is also found earlier."""
    lines = {i: (text or "").split("\n") for i, text in docs}
    full = {i: [k for k, line in enumerate(rows) if line.split()] for i, rows in lines.items()}
    first, runs = {}, []
    for i in sorted(full):
        for start in range(len(full[i])):
            for end in range(start + 1, len(full[i]) + 1):
                run = tuple(lines[i][k] for k in full[i][start:end])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in first:
                        runs.append((i, full[i][start], full[i][end - 1]))
                    first.setdefault(run, i)
    gone = {(i, k) for i, start, end in runs for k in range(start, end + 1)}
    return {i: None if text is None else "\n".join(line for k, line in enumerate(lines[i]) if (i, k) not in gone) for i, text in docs}


def test_repeated_runs(spark):
    # Few different lines of 1 to 4 words, so that runs of all lengths repeat within and across texts.
    rng = random.Random(3)
    pool = [" ".join(f"w{rng.randrange(30)}" for _ in range(rng.randint(1, 4))) for _ in range(14)] + ["", "  "]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    frame = spark.createDataFrame([(i, text, "kept") for i, text in docs], "doc_id long, text string, `first` string")
    found = {row.doc_id: row.text for row in remove_repeated_runs(frame, min_words=6).collect()}
    assert found == expected(docs, 6)
    assert sum(found[i] != text for i, text in docs) > 10


def test_first_copy_stays(spark):
    passage = " ".join(f"word{i}" for i in range(55))
    frame = spark.createDataFrame([(3, f"a\n{passage}\nb"), (1, f"{passage}\nown words"), (2, "short line\nc"), (4, "short line")], "doc_id long, text string")
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in remove_repeated_runs(frame).collect()}
    assert found == {1: (f"{passage}\nown words", 0), 2: ("short line\nc", 0), 3: ("a\nb", 1), 4: ("short line", 0)}


def test_passages_inside_lines(spark):
    # A made-up passage in the middle of different lines, once also wrapped differently.
    words = [f"word{i}" for i in range(55)]
    passage, wrapped = " ".join(words), " ".join(words[:20]) + "\n" + "  ".join(words[20:])
    docs = [(1, f"one two {passage} three\nfour"), (2, f" five\n\nsix {passage} seven eight\nnine"), (3, f"ten {wrapped}\neleven"),
            (4, f"{' '.join(words[:49])} twelve"), (5, f"{passage} {passage} thirteen")]
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: (docs[0][1], 0), 2: (" five\n\nsix seven eight\nnine", 0), 3: ("ten\neleven", 1), 4: (docs[3][1], 0), 5: ("thirteen", 0)}


def test_passages_equal_a_plain_search(spark):
    # Made-up texts that share pieces of 30 to 90 words, cut at any word.
    rng = random.Random(8)
    pool = [f"p{rng.randrange(900)}" for _ in range(400)]
    docs = []
    for i in range(40):
        pieces = []
        for k in range(3):
            start = rng.randrange(300)
            pieces += [f"own{i}x{k}", *pool[start:start + rng.randint(30, 90)]]
        docs.append((i, " ".join(pieces)))
    seen, expected = set(), {}
    for i, text in docs:
        words, gone = text.split(), set()
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            gone |= set(range(at, at + 50)) if run in seen else set()
            seen.add(run)
        expected[i] = [word for at, word in enumerate(words) if at not in gone]
    found = {row.doc_id: row.text.split() for row in remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == expected
    assert sum(len(expected[i]) < len(text.split()) for i, text in docs) > 10


def test_only_tables_that_the_result_reads_stay_on_storage(spark):
    # Made-up lines, the same ones in every document.
    docs = [(i, "\n".join(f"line {k} with six words here" for k in range(12))) for i in range(4)]
    root = work_root(spark)
    storage = Storage(spark, root)
    before = {name: set(storage.names(f"{root}/{name}")) for name in ("corpus", "scratch")}
    rest = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"))
    left = {f"{name}/{table}" for name in before for table in set(storage.names(f"{root}/{name}")) - before[name]}
    assert left == {"/".join(path.split("/")[-3:-1]) for path in rest.inputFiles()}
