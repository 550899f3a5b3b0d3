"""Merge counts against the sentencepiece library."""

import os
import random

import pytest

from uploadpulse.llm.queries import PIECE_MODEL
from uploadpulse.llm.token_count import MergeCounter


@pytest.fixture(scope="module")
def counter():
    return MergeCounter(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def test_random_texts(counter):
    rng = random.Random(1)
    for alphabet in ("ab  the\n日本語ﬁ é ▁\U0001f600 \x00\t..,,<s> ​", "    a.", "thing ou"):
        for _ in range(2000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 30)))
            assert counter.count(text) == len(counter.model.encode(text)), text


def test_long_texts(counter):
    for text in ("a" * 100_000, "日本" * 20_000, " " * 5000, "word " * 20_000):
        assert counter.count(text) == len(counter.model.encode(text))


def test_nothing_to_count(counter):
    assert counter.count(None) == counter.count("") == 0


def test_memory_is_bounded(counter):
    counter.room = 30
    for i in range(100):
        counter.count(f"zq{i}kx")
    assert counter.room >= 0 and counter.count("zq99kx") == len(counter.model.encode("zq99kx"))
