"""Toxicity scores from a counterfactually regularised linear classifier.

A text is the set of its words and of their beginnings, so that inflected
forms share features. A logistic model is fitted to labelled texts with two
penalties: one on the size of weights, which leaves few of them, and one on
the change of a text's score when its identity terms are swapped for those of
another group. The second keeps neutral mentions of a group from counting as
toxic because they are frequent in toxic texts.

Null and empty texts get the score of a text without features.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcare.llm.pieces import PieceArrays
from sparkcare.session import checkpointed

#: Groups of terms that may stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"),
    ("muslim", "christian", "jewish", "hindu"), ("muslims", "christians", "jews", "hindus"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"),
)
#: Lengths of word beginnings that are features.
PREFIXES = (4, 5)
#: At most so many distinct labelled texts are learnt from, those with the lowest hashes.
TRAINING_TEXTS = 12_000
#: Features that stay after a first look at how much they tell, and texts that must hold each.
FEATURES, LEAST_TEXTS = 3_000, 4
SIZE_PENALTY, SWAP_PENALTY, STEPS = 1e-4, 1.0, 400

_WORDS = re.compile(r"[^\W_]+").findall


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word and of its beginnings."""
    return [crc32(f"={word}".encode("utf-8", "surrogatepass")),
            *(crc32(f"^{word[:n]}".encode("utf-8", "surrogatepass")) for n in PREFIXES if len(word) >= n)]


def _features(keep: np.ndarray | None = None) -> PieceArrays:
    """Features of texts, or those of them that are in ``keep``; they come as often as their words."""
    known = None if keep is None else frozenset(keep.tolist())

    def encode(words: list[str]) -> Iterator[bytes]:
        for word in words:
            found = word_features(word)
            yield array("I", found if known is None else [f for f in found if f in known]).tobytes()

    return PieceArrays(pc.utf8_split_whitespace, lambda chunk: _WORDS(chunk.lower()), encode)


def _feature_sets(features: PieceArrays, texts: Iterable[str]) -> list[np.ndarray]:
    """Sorted distinct hashes for each text."""
    return [np.unique(found.values.to_numpy()).astype(np.int64) for lists in features.lists(pa.array(texts, pa.large_string()))
            for found in lists]


class IdentitySwap:
    """Replaces identity terms by the next term of their group."""

    def __init__(self, groups: Iterable[tuple[str, ...]] = IDENTITY_TERMS):
        self.other = {a: b for g in groups for a, b in zip(g, g[1:] + g[:1])}
        self.pattern = re.compile(rf"\b({'|'.join(map(re.escape, self.other))})\b", re.I) if self.other else None

    def __call__(self, text: str) -> str:
        return self.pattern.sub(lambda m: self.other[m[0].lower()], text) if self.pattern else text


@dataclass(frozen=True)
class FeatureSets:
    """The feature hashes of several texts, end to end, and how many each text has."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> FeatureSets:
        """From an Arrow column of lists, without a Python object for each hash."""
        lists = column.combine_chunks()
        return cls(lists.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))


class _Rows:
    """A sparse matrix of ones, by the places of its columns."""

    def __init__(self, sets: FeatureSets, columns: np.ndarray):
        at = np.minimum(np.searchsorted(columns, sets.hashes), max(len(columns) - 1, 0))
        known = columns[at] == sets.hashes if len(columns) else np.zeros(len(at), bool)
        self.row, self.column = np.repeat(np.arange(len(sets.sizes)), sets.sizes)[known], at[known]
        self.shape = len(sets.sizes), len(columns)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit_weights(texts: FeatureSets, labels: np.ndarray, with_terms: FeatureSets, swapped: FeatureSets,
                size_penalty: float = SIZE_PENALTY, swap_penalty: float = SWAP_PENALTY,
                steps: int = STEPS) -> tuple[dict[int, float], float]:
    """Feature weights and offset by accelerated proximal gradient steps.

    labels:     from 0 to 1, the share of a text's labels that call it toxic
    with_terms: features of texts with identity terms, and in ``swapped`` after the swap
    """
    count, pairs = len(labels), len(swapped.sizes)
    positive = max(labels.sum(), 1)
    negative = max(len(labels) - labels.sum(), 1)
    features, inverse = np.unique(texts.hashes, return_inverse=True)
    toxic = np.repeat(labels, texts.sizes).astype(float)
    in_toxic = np.bincount(inverse, toxic, len(features))
    in_all = np.bincount(inverse, minlength=len(features))
    in_clean = in_all - in_toxic
    share = in_all / (positive + negative)
    gap = np.abs(in_toxic / positive - in_clean / negative) / np.sqrt(share * (1 - share) * (1 / positive + 1 / negative) + 1e-9)
    told = np.flatnonzero(in_all >= min(LEAST_TEXTS, positive))
    columns = np.sort(features[told[np.argsort(-gap[told], kind="stable")[:FEATURES]]])

    x, before, after = (_Rows(sets, columns) for sets in (texts, with_terms, swapped))
    # The steepest curvature bounds the step; a few power iterations find it.
    probe = np.ones(len(columns))
    for _ in range(10):
        probe = x.back(x.dot(probe)) / count
        curve = np.linalg.norm(probe)
        probe = probe / max(curve, 1e-9)
    change = np.ones(len(columns))
    swing = 0.0
    for _ in range(10 if pairs else 0):
        moved = after.dot(change) - before.dot(change)
        change = (after.back(moved) - before.back(moved)) / pairs
        swing = np.linalg.norm(change)
        change = change / max(swing, 1e-9)
    step = 1 / (0.3 * curve + 0.3 + 2.2 * swap_penalty * swing)

    weights = ahead = np.zeros(len(columns))
    offset = offset_ahead = float(np.log(positive / negative))
    pace = 1.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x.dot(ahead) + offset_ahead, -30, 30))) - labels) / count
        slope = x.back(error)
        if pairs:
            moved = after.dot(ahead) - before.dot(ahead)
            slope = slope + 2 * swap_penalty * (after.back(moved) - before.back(moved)) / pairs
        new = ahead - step * slope
        new = np.sign(new) * np.maximum(np.abs(new) - step * size_penalty, 0)
        new_offset = offset_ahead - step * error.sum()
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / new_pace * (new - weights)
        offset_ahead = new_offset + (pace - 1) / new_pace * (new_offset - offset)
        weights, offset, pace = new, new_offset, new_pace
    kept = np.flatnonzero(weights)
    return dict(zip(columns[kept].tolist(), weights[kept].tolist())), float(offset)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash, and the offset."""

    weights: dict[int, float]
    offset: float

    def score(self, text: Column | str) -> Column:
        """Probability from 0 to 1 that a text is toxic."""
        hashes = np.array(sorted(self.weights), np.uint64)
        weights, offset = np.array([self.weights[h] for h in hashes.tolist()], float), self.offset

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features = _features(hashes)
            for texts in batches:
                for lists in features.lists(texts):
                    rows = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
                    once = np.unique(rows << np.uint64(32) | lists.values.to_numpy())
                    found = weights[np.searchsorted(hashes, once & np.uint64(0xFFFFFFFF))]
                    logits = offset + np.bincount((once >> np.uint64(32)).astype(np.int64), found, len(lists))
                    yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

        return scores(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                   groups=IDENTITY_TERMS, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model to the documents that ``labels`` marks 0 or 1; rows without text or label are passed over.

    Documents meet their labels by the hash of their text, so texts are not
    shuffled. Features are made by Spark; the fit runs where this is called, on
    at most ``training_texts`` texts. Copies of a text count as one, labelled
    with their mean, so that no text outweighs the others.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("key")).where("text is not null")
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    means = checkpointed(texts.select("doc_id", "key").join(marks, "doc_id").groupBy("key").agg(F.avg("label").alias("label")))
    # Hashes are spread evenly: those below the bound are a few more than wanted.
    bound = -2 ** 63 + min(2 ** 64 - 1, 2 ** 64 * (training_texts + 10 * int(training_texts ** 0.5) + 10) // max(means.count(), 1))
    lowest = F.broadcast(means.where(F.col("key") <= bound).orderBy("key").limit(training_texts))
    chosen = texts.select("key", "text").join(lowest, "key").groupBy("key").agg(F.first("text").alias("text"), F.first("label").alias("label"))

    @F.pandas_udf("found array<bigint>, swapped array<bigint>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, swap = _features(), IdentitySwap(groups)
        for texts in batches:
            other = [swap(t) for t in texts]
            changed = [None if a == b else b for a, b in zip(texts, other)]
            yield pd.DataFrame({"found": _feature_sets(known, texts),
                                "swapped": [None if b is None else f for b, f in zip(changed, _feature_sets(known, changed))]})

    found = chosen.select("label", features("text").alias("f")).select("label", "f.*").toArrow()
    if not found.num_rows:
        return ToxicityModel({}, -5.0)
    changed = found.filter(found["swapped"].is_valid())
    return ToxicityModel(*fit_weights(FeatureSets.of(found["found"]), found["label"].to_numpy(), FeatureSets.of(changed["found"]),
                                      FeatureSets.of(changed["swapped"])))
