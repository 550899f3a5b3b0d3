"""Each corpus query against a plain Python version of what it returns."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from uploadpulse.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
EVERY = [queries.nearest_vectors, queries.predicted_languages, queries.balanced_shards, queries.mixed_sources, queries.judged_urls, queries.without_repeated_lines,
         queries.near_duplicate_components, queries.license_labels, queries.encoded_pieces, queries.quality_verdicts, queries.whitened_vectors,
         queries.token_counts]


def result(query, spark, folder, key="doc_id"):
    rows = query(spark, folder).collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


@pytest.mark.parametrize("query", EVERY, ids=lambda query: query.__name__)
def test_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_nearest_vectors(spark, folder, tables):
    vectors = {row["vec_id"]: [math.floor(256 * float(np.float32(x))) for x in row["embedding"]] for row in tables["embeddings"]
               if row["embedding"] is not None and all(x is not None and math.isfinite(x) for x in row["embedding"])}
    expected = set()
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], vector, strict=False)), i) for i, vector in vectors.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in queries.nearest_vectors(spark, folder).collect()} == expected


def test_predicted_languages(spark, folder, tables):
    found, right = result(queries.predicted_languages, spark, folder), []
    for row in tables["documents"]:
        got = found[row["doc_id"]]
        assert got.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= got.score <= 1
        if not any(char.isalpha() for char in row["text"] or ""):
            assert (got.lang_pred, got.score) == ("und", 0)
        elif got.held_out and row["doc_id"] < 240:
            right.append(got.lang_pred == row["lang"])
    assert len(right) > 30 and np.mean(right) > 0.97


def test_balanced_shards(spark, folder, tables):
    found = result(queries.balanced_shards, spark, folder)
    together, loads, slots = defaultdict(set), Counter(), defaultdict(list)
    for row in tables["documents"]:
        got, text = found[row["doc_id"]], (row["text"] or "").encode()
        assert (got.size, got.text_crc32, got.law) == (len(text) + 1, None if row["text"] is None else zlib.crc32(text), "bytes")
        together[row["text"]].add(got.shard)
        loads[got.shard] += got.size
        slots[got.shard].append(got.slot)
    assert all(len(shards) == 1 for shards in together.values())
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    # Two texts are larger than a fair share; the other six shards are nearly equal.
    rest = sorted(loads.values())[:6]
    assert set(loads) == set(range(8)) and max(rest) - min(rest) < 300


def test_mixed_sources(spark, folder, tables):
    found = result(queries.mixed_sources, spark, folder)
    sizes, taken, largest = Counter(), Counter(), Counter()
    for row in tables["documents"]:
        got, words = found[row["doc_id"]], len(WORD.findall(row["text"] or ""))
        assert got.size == words and got.taken <= 2 * words
        sizes[row["source"]] += words
        taken[row["source"]] += got.taken
        largest[row["source"]] = max(largest[row["source"]], words)
    order = sorted((source for source in sizes if source is not None)) + [None]
    weights, targets, open_sources, left = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}, {}, set(order), 1.5 * sum(sizes.values())
    while True:
        share = left / sum(weights[source] for source in open_sources)
        full = {source for source in open_sources if weights[source] * share > 2 * sizes[source]}
        if not full:
            break
        targets |= {source: 2.0 * sizes[source] for source in full}
        left, open_sources = left - sum(2 * sizes[source] for source in full), open_sources - full
    targets |= {source: weights[source] * share for source in open_sources}
    for row in tables["documents"]:
        got = found[row["doc_id"]]
        assert got.source_size == sizes[row["source"]] and got.target == pytest.approx(targets[row["source"]])
        assert abs(taken[row["source"]] - got.target) <= largest[row["source"]]
    assert {i: row.taken for i, row in result(queries.mixed_sources, spark, folder).items()} == {i: row.taken for i, row in found.items()}


def test_judged_urls(spark, folder, tables):
    found = result(queries.judged_urls, spark, folder, "page_id")
    for row in tables["pages"]:
        got, (_, scheme, rest) = found[row["page_id"]], (row["url"] or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if scheme else "").groups()
        host = host.translate(LOWER)
        fits = [rule for rule in queries.URL_RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        rule = max(fits, key=len, default=None)
        listed = bool(set(re.split("[.-]", host)) & set(queries.UNWANTED_WORDS))
        verdict = queries.URL_RULES[rule] if rule else "block" if listed else "allow"
        assert (got.host, got.path, got.rule, got.verdict, got.listed) == (host, path, rule, verdict, listed)


def test_near_duplicate_components(spark, folder, tables):
    sets = {}
    for row in tables["documents"]:
        words = WORD.findall((row["text"] or "").translate(LOWER))
        sets[row["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = result(queries.near_duplicate_components, spark, folder)
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets) - 40


def test_license_labels(spark, folder, tables):
    found = result(queries.license_labels, spark, folder)
    for row in tables["documents"]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").translate(LOWER))
        places = [(i, label) for phrase, label in queries.LICENSE_PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts, got = [i for i, _ in places], found[row["doc_id"]]
        assert (got.n_words, got.n_base, got.first_word, got.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert got.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(got.base_labels.split(",")) <= set(got.labels.split(",")) or not got.base_labels
    assert any(row.labels == "gpl,gpl-3.0" for row in found.values())


def test_encoded_pieces(spark, folder, tables):
    import os

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    found = result(queries.encoded_pieces, spark, folder)
    for row in tables["documents"]:
        got = found[row["doc_id"]]
        assert got.ids == model.encode(row["text"] or "")
        assert got.n_tokens == len(got.ids) and got.exact == ("▁" not in (row["text"] or ""))


def test_token_counts(spark, folder, tables):
    import os

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    found = result(queries.token_counts, spark, folder)
    for row in tables["documents"]:
        text = row["text"] or ""
        tokens = len(model.encode(text))
        assert tuple(found[row["doc_id"]])[1:] == (len(text.encode()), tokens, tokens > 4096)
    assert any(row.over_limit for row in found.values())


def test_quality_verdicts(spark, folder, tables):
    found, kept = result(queries.quality_verdicts, spark, folder), []
    for row in tables["documents"]:
        text, got = row["text"] or "", found[row["doc_id"]]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == expected
        assert got.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got.kept and got.base_failed)
        kept += [] if got.base_failed else [got.kept]
    assert np.mean(kept) > 0.95
