"""Small tables made up for these tests: invented words, copies, and odd rows (null, empty, blank and very long texts)."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SYLLABLES = {"en": ["th", "er", "ing", "on", "and", "re"], "de": ["sch", "ei", "ung", "ü", "der", "pf"], "fr": ["eau", "é", "ç", "ou", "que", "è"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents():
    rng = random.Random(5)
    rows, sources = [], ["a", "b", "B", None, "é"]
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        text = "\n".join(invented(rng, lang, rng.randint(3, 40)) for _ in range(rng.randint(1, 5)))
        rows.append([text, lang])
    for i in range(0, 60, 3):  # exact copies and copies with a changed or added word
        words = rows[i][0].split(" ")
        words[len(words) // 2] = "changed"
        rows += [list(rows[i]), [" ".join(words), rows[i][1]], [rows[i][0] + " added", None]]
    long = invented(rng, "en", 30_000)
    rows += [[None, "en"], [None, None], ["", "fr"], ["  \n\t ", "de"], ["123 456 !?", "en"], [long, "en"], [long + " x", "en"],
             ["One", "en"], ["one", "en"], ["ONE two", "en"], ["tab\tand\x0bfeed\u00a0joined ﬁ 日本語 \U0001f600 ▁", "en"],
             ["Released under the MIT License. See the Apache-License, the GNU  General\nPublic License.", "en"],
             ["This work is licensed under GNU General Public License version 3", "en"], ["loop the loop now " * 12, "en"],
             ["# * % & | < > $ " * 9, "de"]]
    return [{"doc_id": i, "text": text, "lang": lang, "source": sources[i % 5] if i % 3 else "a", "n_chars": len(text or ""), "row": 1}
            for i, (text, lang) in enumerate(rows)]


def embeddings():
    rng = random.Random(6)
    vectors = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(700)]
    for i in range(0, 300, 2):  # one very common vector, so that most scores tie
        vectors[i] = vectors[0]
    vectors += [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.5] * 3, []]
    return [{"vec_id": i, "embedding": vector, "label": 0} for i, vector in enumerate(vectors)]


def pages():
    urls = ["https://a.Example.NET/en/1?x=/de/", "http://example.net/en", "http://net/", "http://x.net", "ftp://casino-win.example.com/de/2", "http://a.casino.example.com/x",
            "https://b.org/fr/", "https://b.org/f", "no scheme", "", None, "http://", "http://host#top", "http://host?x=http://y/", "http://ÄB.org/FR/", "x://spam.org/fr/1"]
    return [{"page_id": i, "url": url, "html": ""} for i, url in enumerate(urls * 3 + [f"http://h{i}.com/" for i in range(500)])]


@pytest.fixture(scope="session")
def tables():
    """The rows by table name."""
    docs = documents()
    labels = [{"doc_id": row["doc_id"], "quality": int("%" not in (row["text"] or "")), "toxic": 0} for row in docs[::2]]
    return {"documents": docs, "embeddings": embeddings(), "pages": pages(), "labels": labels}


SCHEMAS = {
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int64()), ("row", pa.int64())]),
    "embeddings": pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())), ("label", pa.int32())]),
    "pages": pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]),
    "labels": pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]),
}


@pytest.fixture(scope="session")
def folder(tables, tmp_path_factory):
    """A folder with the tables as Parquet files."""
    path = tmp_path_factory.mktemp("tables")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path / f"{name}.parquet", row_group_size=64)
    return str(path)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """The same tables without rows."""
    path = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        pq.write_table(schema.empty_table(), path / f"{name}.parquet")
    return str(path)
