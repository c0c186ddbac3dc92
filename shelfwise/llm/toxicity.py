"""Toxic passages and document scores from a linear-chain conditional random field over words.

Labels exist for documents only.  Words of toxic documents whose form is much more frequent there than in clean ones are
taken as labelled toxic, and the chain learns from them how words and their neighbours tell toxic passages.  The
marginal probabilities of all words add up to the document's score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The model is fitted on at most this many labelled documents, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 4000
# Words that one step of a pass over a chain covers at once are this far apart.
STRIDE = 64
EDGES = ".,!?;:#*$%&|<>\"'()[]{}"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A form is a feature from this log ratio of its document rates on, and marks a word as toxic from the second on.
FEATURE_RATIO, MARKER_RATIO, LEAST_DOCUMENTS = 1.0, 3.0, 4
CACHED_WORDS = 400_000
# Bytes of text that a task scores in one step.
TEXT_AT_ONCE = 1 << 21


def forms(word: str) -> list[str]:
    """The word without case and outer punctuation, and its beginnings, each ending in a hyphen."""
    word = word.lower().strip(EDGES)
    return [word, *(word[:n] + "-" for n in range(4, min(9, len(word))))]


@dataclass
class Chain:
    """Weights of forms, the weight of any word, and log weights of clean-toxic, toxic-clean and toxic-toxic steps."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    document: np.ndarray

    def word_weight(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in forms(word))

    def marginals(self, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each word of texts laid end to end; ``first`` marks each text's first word."""
        return chain_odds(np.exp(np.clip(weights, -30, 30)), first, np.exp(self.steps))[0]


def along(emit: np.ndarray, first: np.ndarray, into: float, out: float, stay: float) -> np.ndarray:
    """Odds carried from word to word: ``x = emit * (into + stay * x) / (1 + out * x)``, and ``emit`` where ``first``.

    Each word maps the odds before it by a 2 x 2 matrix.  The matrices of ``STRIDE`` words are multiplied up for all
    stretches at once, which gives the odds at each stretch's start; then all stretches are filled in together.  The result
    is that of a pass over the whole text.
    """
    columns = -(-len(emit) // STRIDE)
    pad = columns * STRIDE - len(emit)
    e = np.concatenate([emit, np.ones(pad)]).reshape(columns, STRIDE).T.copy()
    new = np.concatenate([first, np.ones(pad, bool)]).reshape(columns, STRIDE).T.copy()
    a, b, c, d = np.ones(columns), np.zeros(columns), np.zeros(columns), np.ones(columns)
    for k in range(STRIDE):
        low_a, low_b = c + out * a, d + out * b
        a, b = e[k] * (stay * a + into * c), e[k] * (stay * b + into * d)
        # A first word forgets what came before it.
        a, b = np.where(new[k], 0, a), np.where(new[k], e[k], b)
        c, d = np.where(new[k], 0, low_a), np.where(new[k], 1, low_b)
        size = np.maximum(np.maximum(a, b), np.maximum(c, d))
        a, b, c, d = a / size, b / size, c / size, d / size
    x, starts = 0.0, []
    for p, q, r, s in zip(a.tolist(), b.tolist(), c.tolist(), d.tolist()):
        starts.append(x)
        x = (p * x + q) / (r * x + s)
    x, found = np.array(starts), np.empty_like(e)
    for k in range(STRIDE):
        x = found[k] = np.where(new[k], e[k], e[k] * (into + stay * x) / (1 + out * x))
    return found.T.ravel()[:len(emit)]


def chain_odds(emit: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over two states, kept as odds of toxic to clean.

    ``emit`` are the odds of each word by itself, for texts laid end to end; ``first`` marks each text's first word.
    Returns the marginal probabilities and the expected number of each kind of step.
    """
    into, out, stay = steps
    last = np.concatenate([first[1:], np.ones(min(1, len(first)), bool)])
    ahead = along(emit, first, into, out, stay)
    coming = along(emit[::-1], last[::-1], out, into, stay)[::-1]
    odds = ahead * (coming / emit)
    before, after = ahead[:-1][~first[1:]], coming[1:][~first[1:]]
    parts = np.stack([into * after, before * out, before * stay * after])
    return odds / (1 + odds), (parts / (1 + parts.sum(axis=0))).sum(axis=1)


def first_words(lengths: np.ndarray) -> np.ndarray:
    """Marks the first word of each text among the words of all of them; texts may have none."""
    first = np.zeros(int(lengths.sum()), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    return first


def document_evidence(expected: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a document's score rests on: its expected toxic words, their rate and its length."""
    return np.stack([np.ones(len(lengths)), np.log1p(expected), np.log1p(200 * expected / np.maximum(lengths, 1)),
                     np.log1p(lengths)], axis=1)


def fit_chain(words: list[str], texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 120) -> Chain:
    """Fit the chain's weights on texts with document labels; a text is a row of positions in ``words``."""
    seen = [Counter(), Counter()]
    for label in (1, 0):
        for text, own in zip(texts, toxic):
            if own == label:
                found = {f for k in np.unique(text) for f in forms(words[k])}
                seen[label].update(found if label else found & seen[1].keys())
        if label:
            seen[1] = Counter({f: n for f, n in seen[1].items() if n >= LEAST_DOCUMENTS})
    totals = [int((toxic == 0).sum()), int((toxic == 1).sum())]
    ratio = {f: np.log((n + 0.5) / (totals[1] + 1)) - np.log((seen[0][f] + 0.5) / (totals[0] + 1)) for f, n in seen[1].items()}
    features = {f: k for k, f in enumerate(sorted(f for f, r in ratio.items() if r > FEATURE_RATIO))}
    by_word = [[features[f] for f in forms(w) if f in features] for w in words]
    at_word = np.repeat(np.arange(len(words)), [len(x) for x in by_word])
    at_feature = np.array([f for x in by_word for f in x], int)
    strong = np.array([ratio[f] > MARKER_RATIO for f in features], bool)
    marked = np.zeros(len(words), bool)
    marked[at_word[strong[at_feature]]] = True
    lengths, tokens = np.array([len(t) for t in texts], int), np.concatenate([np.empty(0, int), *texts])
    labels = (marked[tokens] & np.repeat(toxic == 1, lengths)).astype(float)
    weights, steps = np.zeros(len(features) + 1), np.array([-4.0, 0.0, -1.0])
    weights[-1] = -5.0
    if not labels.any():
        return Chain({}, -5.0, steps, np.array([-5.0, 0, 0, 0]))
    first = first_words(lengths)
    before, after = labels[:-1][~first[1:]], labels[1:][~first[1:]]
    wanted = np.array([((1 - before) * after).sum(), (before * (1 - after)).sum(), (before * after).sum()])
    speed, size = np.zeros(len(weights) + 3), np.zeros(len(weights) + 3)
    for k in range(1, rounds + 1):  # Adam on the penalised likelihood
        by_form = weights[-1] + np.bincount(at_word, weights[at_feature], len(words))
        p, expected = chain_odds(np.exp(np.clip(by_form[tokens], -30, 30)), first, np.exp(steps))
        missing = np.bincount(tokens, labels - p, len(words))
        slope = np.concatenate([np.bincount(at_feature, missing[at_word], len(features)), [missing.sum()], wanted - expected])
        slope -= 0.1 * np.concatenate([weights[:-1], [0], steps])
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        move = 0.15 * (speed / (1 - 0.9 ** k)) / (np.sqrt(size / (1 - 0.99 ** k)) + 1e-8)
        weights, steps = weights + move[:-3], steps + move[-3:]
    return Chain({f: float(weights[k]) for f, k in features.items()}, float(weights[-1]), steps, np.array([-5.0, 0, 0, 0]))


def fit_document_score(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    weights, ridge = np.zeros(evidence.shape[1]), np.diag([1e-3] + [0.1] * (evidence.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (toxic - p) - ridge @ weights
        weights = weights + np.linalg.solve((evidence.T * (p * (1 - p))) @ evidence + ridge, slope)
    return weights


def expected_toxic(chain: Chain, weights: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected toxic words of each text, and the marginal of every word."""
    p = chain.marginals(weights, first_words(lengths)) if len(weights) else np.empty(0)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return np.diff(np.concatenate([[0.0], np.cumsum(p)])[ends]), p


def train(labelled: pd.DataFrame) -> Chain:
    """A chain fitted on ``text`` and ``toxic``; its document score is fitted on every third row, kept out of the chain."""
    index: defaultdict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    texts = [np.array([index[w] for w in (t or "").encode("utf-8", "surrogatepass").split()], np.int32) for t in labelled["text"]]
    words, toxic = [w.decode("utf-8", "surrogatepass") for w in index], labelled["toxic"].to_numpy(int)
    own = np.arange(len(texts)) % 3 == 2
    chain = fit_chain(words, [t for t, o in zip(texts, own) if not o], toxic[~own])
    if own.any() and chain.weights:
        weights = np.array([chain.word_weight(w) for w in words])
        rest = [t for t, o in zip(texts, own) if o]
        lengths = np.array([len(t) for t in rest], int)
        expected, _ = expected_toxic(chain, weights[np.concatenate([np.empty(0, int), *rest])], lengths)
        chain.document = fit_document_score(document_evidence(expected, lengths), toxic[own])
    return chain


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training to measure the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Texts and labels of at most ``most`` labelled documents that are not held out."""
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.max(F.struct("toxic", "text")).alias("row"))
    return rows.select("doc_id", "row.*").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()


def portions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts whose texts, after a first one of any length, take less than ``TEXT_AT_ONCE`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            yield batch.slice(start, end - start)


def score_rows(docs: DataFrame, chain: Chain, kept: list[int]) -> DataFrame:
    """Score every row of ``docs`` by its ``text``.

    Returns the columns at the positions ``kept``, named ``c0``, ``c1`` and so on by position, followed by ``score`` and
    ``spans``.  Rows pass through the scoring task whole, so nothing has to be joined back.
    """
    at = docs.columns.index("text")
    fields = [T.StructField(f"c{k}", docs.schema[k].dataType) for k in kept]
    schema = T.StructType(fields + T.StructType.fromDDL("score double, spans array<struct<start:int,end:int>>").fields)
    names = schema.names

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, float] = {}
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in portions(batches, at):
            texts, weights, lengths = batch.column(at), [], []
            for text in texts:
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                for word in set(words).difference(cache):
                    cache[word] = chain.word_weight(word.decode("utf-8", "surrogatepass"))
                weights.append(np.fromiter(map(cache.__getitem__, words), float, len(words)))
                lengths.append(len(words))
            lengths = np.array(lengths, int)
            expected, p = expected_toxic(chain, np.concatenate([np.empty(0), *weights]), lengths)
            score = 1 / (1 + np.exp(-np.clip(document_evidence(expected, lengths) @ chain.document, -30, 30)))
            spans, start = [], 0
            for text, n in zip(texts, lengths):
                own, found = p[start:start + n] >= 0.5, []
                if own.any():
                    for hit, m in zip(own, WORD.finditer(text.as_py())):
                        if hit and found and found[-1]["next"]:
                            found[-1]["end"] = m.end()
                        elif hit:
                            found.append({"start": m.start(), "end": m.end()})
                        if found:
                            found[-1]["next"] = hit
                spans.append([{"start": x["start"], "end": x["end"]} for x in found])
                start += n
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(score), pa.array(spans, spans_type)], names)

    return docs.toDF(*[f"c{k}" for k in range(len(docs.columns))]).mapInArrow(work, schema)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` (start, end in code points of toxic passages) for every row of ``docs``.

    Null texts count as empty and get the score of a text without words; repeated rows stay; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return score_rows(texts, chain, [0]).withColumnRenamed("c0", "doc_id")


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with a chain trained on ``labels``: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``spans``.

    Only labels of documents that are not held out are used.  Without toxic labels every score is near 0.  Null texts count as
    empty and get the score of a text without words, repeated rows stay, other columns are ignored and an empty table gives
    an empty result.
    """
    scored = score_documents(docs, train(training_sample(docs, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score stays below ``threshold``, with all their columns; each row is judged by itself."""
    scored = score_rows(docs, train(training_sample(docs, labels)), list(range(len(docs.columns))))
    return scored.where(F.col("score") < threshold).select(*[F.col(f"c{k}").alias(name) for k, name in enumerate(docs.columns)])
