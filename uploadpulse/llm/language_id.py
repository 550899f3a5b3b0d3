"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit looks at
the letter trigrams of a text and says on which side of the bit it lies. The
language whose codeword costs the least, each bit weighed by the logistic loss
of its classifier's margin, is the prediction. With more bits than needed to
tell the languages apart, a few wrong classifiers do not change it.

Texts without a letter (null and empty ones too) get ``und`` with score 0.
Documents whose best codeword holds less than half of the weight, ties
included, are flagged as ambiguous. Without any labelled text, every document
is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import slices

UNDETERMINED = "und"
BUCKETS = 1 << 15
SLICE_CHARS = 1 << 20
RESULT = "lang string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (languages x bits of -1 and 1) and the log odds of trigrams (bits x buckets)."""

    languages: list[str]
    codes: np.ndarray
    odds: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, the lower-case letter it stands for, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of joined texts, where each text's trigrams start, and each text's number of letters.

    Everything but letters counts as one kind of gap; three gaps precede each text.
    """
    joined = "\0\0\0" + "\0\0\0".join(texts)
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.cumsum([0] + [len(text) + 3 for text in texts[:-1]])
    counts = np.add.reduceat((letters > 0).astype(np.int64), starts)
    mixed = letters * np.uint32(0x9E3779B1)
    mixed[1:] ^= letters[:-1] * np.uint32(0x85EBCA77)
    mixed[2:] ^= letters[:-2] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(17)).astype(np.int32), starts, counts


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of -1 and 1 for ``n`` classes.

    Up to seven classes get every split of the classes into two sides; more
    get random splits, 12 for each doubling of the number of classes.
    """
    if n <= 7:
        splits = np.arange(1, max(1, 1 << (n - 1))) if n > 1 else np.zeros(0, int)
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
    else:
        bits = np.random.default_rng(seed).integers(0, 2, (n, 12 * int(np.ceil(np.log2(n)))))
        bits = bits[:, (bits.min(0) == 0) & (bits.max(0) == 1)]
    return (2 * bits - 1).astype(np.float64)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        texts_per_language: int = 400) -> LanguageModel:
    """Learns a model from a bounded sample of labelled rows.

    About ``texts_per_language`` whole texts of each language, chosen by a hash
    of the key, reach the driver; languages with fewer give all they have.
    Rows without a text, a letter or a language teach nothing.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("l is not null and t is not null")
    counts = {row.l: row.n for row in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for pair in ((k, min(1.0, texts_per_language / n)) for k, n in counts.items()) for x in pair])
    sample = rows.where(F.pmod(F.xxhash64("k"), F.lit(1 << 20)) < share[F.col("l")] * (1 << 20)).select("l", "t").collect()
    seen = np.ones((len(languages), BUCKETS)) * 0.5
    place = {name: i for i, name in enumerate(languages)}
    for row in sample:
        hashes, _, letters = _trigrams([row.t])
        if letters[0]:
            seen[place[row.l]] += np.bincount(hashes, minlength=BUCKETS)
    share_of = seen / seen.sum(1, keepdims=True)
    codes = codewords(len(languages))
    odds = [np.log(share_of[bit > 0].mean(0)) - np.log(share_of[bit < 0].mean(0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.array(odds, np.float32).reshape(-1, BUCKETS))


def predict(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """Language, score (the codeword's share of the weight, 0 to 1) and ambiguity of each text."""
    languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    filled = [text or "" for text in texts]
    for start, end in slices([len(text) for text in filled], SLICE_CHARS) if model.languages else ():
        hashes, starts, letters = _trigrams(filled[start:end])
        margins = np.array([np.add.reduceat(odds[hashes], starts, dtype=np.float64) for odds in model.odds]).reshape(-1, end - start).T
        margins /= np.sqrt(np.maximum(letters, 1))[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :]).sum(2)
        weights = np.exp(losses.min(1, keepdims=True) - losses)
        best = losses.argmin(1)
        languages[start:end] = np.where(letters > 0, np.array(model.languages, object)[best], UNDETERMINED)
        scores[start:end] = np.where(letters > 0, 1 / weights.sum(1), 0.0)
    return pd.DataFrame({"lang": languages, "score": scores, "ambiguous": (languages != UNDETERMINED) & (scores <= 0.5)})


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted language, its score and whether it is ambiguous."""
    @F.pandas_udf(RESULT)
    def identified(texts: pd.Series) -> pd.DataFrame:
        return predict(model, texts.tolist())

    return identified(text)
