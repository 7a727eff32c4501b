"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. The vectors of three
letters in a row, rotated by their place, are multiplied into a vector for
the n-gram; a text is the sum of its n-grams, a language the sum of its
texts. A text gets the language whose profile has the highest cosine with it.

Letters are taken in lower case; everything else separates words. A text that
is null or has no letters gets ``und`` and score 0, and so does every text
if nothing was learnt.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
NGRAM = 3
UNKNOWN = "und"
#: Characters and texts that are worked on together.
BATCH_CHARS, BATCH_TEXTS = 1_000_000, 256
#: n-gram codes up to which a table is cheaper than sorting.
TABLE_CODES = 1 << 23


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point 2 if it is a letter, 1 if a mark on one, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)), np.int8, 0x110000)


@lru_cache(maxsize=100_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, dimensions, np.int8) * 2 - 1


def _codes(text: str | None) -> np.ndarray:
    """Code points of the letters, with one 0 around and between words; empty if there are none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _letters()[codes]
    if not (kinds == 2).any():
        return codes[:0]
    codes = np.where(kinds, codes, 0)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])]
    return codes if len(codes) > 1 else codes[:0]


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """A vector of length 1 for each text; zeros for texts without letters."""
    coded = [_codes(t) for t in texts]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    if not lengths.any():
        return np.zeros((len(texts), dimensions), np.float32)
    joined = np.concatenate(coded)
    present = np.zeros(0x110000, bool)
    present[joined] = True
    alphabet = np.flatnonzero(present)
    place = np.cumsum(present) - 1
    letters, size = place[joined], len(alphabet)
    owner = np.repeat(np.arange(len(coded)), lengths)
    grams = letters[:-2] * size * size + letters[1:-1] * size + letters[2:]
    whole = owner[:-2] == owner[2:]  # no n-gram spans two texts
    grams, owner = grams[whole], owner[:-2][whole]
    if size ** NGRAM <= TABLE_CODES:
        seen = np.zeros(size ** NGRAM, bool)
        seen[grams] = True
        distinct, column = np.flatnonzero(seen), (np.cumsum(seen) - 1)[grams]
    else:
        distinct, column = np.unique(grams, return_inverse=True)
    table = np.stack([_letter_vector(int(c), dimensions) for c in alphabet])
    first, second, third = distinct // size ** 2, distinct // size % size, distinct % size
    vectors = np.zeros((len(texts), dimensions), np.float32)
    step = 20_000  # n-gram vectors held at one time
    for low in range(0, len(distinct), step):
        part = slice(low, low + step)
        bound = np.roll(table, 2, 1)[first[part]] * np.roll(table, 1, 1)[second[part]] * table[third[part]]
        inside = (column >= low) & (column < low + step)
        counts = np.bincount(owner[inside] * len(bound) + column[inside] - low, minlength=len(texts) * len(bound))
        vectors += counts.reshape(len(texts), len(bound)).astype(np.float32) @ bound.astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _groups(texts: pd.Series) -> Iterator[list[str | None]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= BATCH_CHARS or len(group) >= BATCH_TEXTS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _vectors(texts: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *map(text_vectors, _groups(texts))])


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages and their profiles, one row of length 1 each."""

    languages: list[str]
    profiles: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """struct<lang: string, score: double> for a text column; the score is the cosine, 0 at least."""
        languages, profiles = self.languages, self.profiles

        @F.pandas_udf("lang string, score double")
        def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                vectors = _vectors(texts)
                if not languages:
                    yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                    continue
                cosines = vectors @ profiles.T
                known = vectors.any(axis=1)
                yield pd.DataFrame({"lang": np.where(known, np.array(languages, object)[cosines.argmax(1)], UNKNOWN),
                                    "score": np.where(known, cosines.max(1).clip(0, 1), 0).astype(float)})

        return best(text)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Profiles of all languages that label a text in ``docs``; rows without text or label are passed over.

    Every labelled text counts, so that rare languages have whole profiles
    too. Each task hands over one sum per language.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = _vectors(batch["text"])
            for name, places in batch.groupby("lang").indices.items():
                total[name] = total.get(name, 0) + vectors[places].sum(axis=0, dtype=np.float64)
        for name, vector in total.items():
            yield pd.DataFrame({"lang": name, "place": range(DIMENSIONS), "value": vector})

    cells = (rows.mapInPandas(sums, "lang string, place int, value double")
             .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    languages = sorted({c.lang for c in cells})
    profiles = np.zeros((len(languages), DIMENSIONS), np.float32)
    for c in cells:
        profiles[languages.index(c.lang), c.place] = c.value
    norms = np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageProfiles(languages, profiles / np.where(norms > 0, norms, 1))
