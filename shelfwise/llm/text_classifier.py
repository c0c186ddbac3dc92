"""Quality of texts from a logistic regression over hashed word n-grams.

A text is read twice: as its words, and as the shapes of its words, in which letters, capitals and digits stand for
themselves and runs count once, so that ``edsh***`` and ``THE!!`` look alike wherever they occur.  A word equal to the
one before it has a shape of its own.  N-grams of both are hashed into a fixed number of weights, which are learned by
follow-the-regularised-leader updates.  A score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The model is fitted on at most this many labelled documents, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 4000
# The number of weights is two to this power.
WEIGHT_BITS = 18
# Longest n-grams of words and of word shapes.
WORD_GRAM, SHAPE_GRAM = 2, 3
PASSES = 4
LEARNING_RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 0.02, 0.1

_SHAPE = bytes(
    ord("A") if chr(b).isascii() and chr(b).isupper() else ord("0") if chr(b).isascii() and chr(b).isdigit()
    else ord("a") if b >= 128 or chr(b).isalpha() else b for b in range(256))
_RUN = re.compile(rb"(\S)\1+")
_SEED, _AGAIN = 11, np.uint64(1)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_SEED)), np.uint64, len(words))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers and values of a text's n-grams; weight 0 is the bias, and a null text is an empty one.

    The values of each kind of n-gram are square roots of its shares, so texts of any length weigh the same.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words, shapes = _hashes(data.lower().split()), _hashes(_RUN.sub(rb"\1", data.translate(_SHAPE)).split())
    shapes[1:][words[1:] == words[:-1]] = _AGAIN
    places, values = [np.zeros(1, np.int64)], [np.ones(1)]
    for kind, (sequence, longest) in enumerate(((words, WORD_GRAM), (shapes, SHAPE_GRAM))):
        grams = sequence
        for n in range(longest):
            if n:
                grams = grams[:-1] * _STEP ^ sequence[n:]
            hashed = (grams + np.uint64(8 * kind + n)) * _MIX >> np.uint64(64 - WEIGHT_BITS)
            found, counts = np.unique(hashed, return_counts=True)
            places.append(found.astype(np.int64))
            values.append(np.sqrt(counts / max(len(hashed), 1)))
    return np.concatenate(places), np.concatenate(values)


def probability(weights: np.ndarray, text: str | None) -> float:
    """Probability that a text belongs to class 1."""
    places, values = features(text)
    return float(1 / (1 + np.exp(-np.clip(weights[places] @ values, -30, 30))))


class Leader:
    """Weights that follow the regularised leader: each is a closed form of its summed slopes."""

    def __init__(self):
        self.slopes, self.squares = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        slopes, squares = self.slopes[places], self.squares[places]
        pull = -np.sign(slopes) * np.maximum(np.abs(slopes) - L1, 0)
        return pull / ((SMOOTHING + np.sqrt(squares)) / LEARNING_RATE + L2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        """One update with one text."""
        own = self.weights(places)
        slope = importance * (1 / (1 + np.exp(-np.clip(own @ values, -30, 30))) - label) * values
        before = self.squares[places]
        rate = (np.sqrt(before + slope ** 2) - np.sqrt(before)) / LEARNING_RATE
        # Two n-grams of a text may share a weight; both of their updates count.
        np.add.at(self.slopes, places, slope - rate * own)
        np.add.at(self.squares, places, slope ** 2)


def train(texts: list[str | None], labels: list[int], passes: int = PASSES) -> np.ndarray:
    """Weights learned from texts with labels 0 and 1; both classes weigh the same.

    Without texts all weights are 0, which gives every text a score of 0.5.
    """
    leader, share = Leader(), sum(labels) / max(len(labels), 1)
    importance = {0: 0.5 / max(1 - share, 1e-9), 1: 0.5 / max(share, 1e-9)}
    rows = [features(t) for t in texts]
    for k in range(passes):
        for row in np.random.default_rng(k).permutation(len(rows)):
            leader.learn(*rows[row], labels[row], importance[labels[row]])
    return leader.weights()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training to measure the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``label`` and ``text`` of at most ``most`` labelled documents that are not held out, in a fixed order."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    chosen = known.where("doc_id is not null and label in (0, 1)").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The chosen ids are bounded by ``most``.
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max(F.struct("label", "text")).alias("row")).orderBy(
        F.xxhash64("doc_id"), "doc_id").select("row.label", "row.text")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([probability(weights, text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, score double")


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Score every document by a model learned from the column ``label`` of ``labels``.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for label 1) and ``predicted`` (1 from ``threshold`` on) for
    every row of ``docs``.  Labels of held-out documents are not used.  Null texts count as empty, repeated rows stay,
    other columns are ignored, an empty table gives an empty result, and without labels every score is 0.5.  Labels other
    than 0 and 1 are left out; of a document labelled twice the higher label counts.
    """
    rows = training_rows(docs, labels, label).collect()
    scored = score(docs, train([r.text for r in rows], [r.label for r in rows]))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
