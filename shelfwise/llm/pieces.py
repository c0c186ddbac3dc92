"""Texts encoded with the pieces of a SentencePiece vocabulary, with the N best segmentations.

Pieces are scored by their rank in the vocabulary, and a segmentation by the sum of its pieces' scores.  A forward pass
over all distinct words of a batch finds the best score up to every place, and with a backward pass what each word loses
when it leaves its best segmentation.  The words that are cheapest to change get an A* search from their end, for which
the forward scores are exact estimates; it therefore meets complete segmentations in order of score.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces never cross from text into a space or over a line end, so these parts of a text are segmented by themselves.
PART = re.compile(r" *[^ \n]+| +|\n")
# What each byte costs where characters have no piece of their own.
BYTE_COST = 20.0
# Distinct parts of texts that the forward and backward passes take at a time.
PARTS_AT_ONCE = 50_000
CHARACTERS = 1 << 21  # more than the highest code point
CHANGE = "struct<at:int,dropped:int,ids:array<int>>"
ENCODED = f"doc_id long, text_crc32 long, ids array<int>, score double, others array<struct<score:double,changes:array<{CHANGE}>>>, reads_back boolean"


@dataclass
class Vocabulary:
    """Pieces with their score and ids, the ids of single bytes and the bytes of each id.

    ``pieces`` also holds every beginning of a piece that is none itself, with None.  ``steps`` are the same as a sorted
    table: a beginning's number and the next character lead to the beginning one longer, ``scores`` and ``numbers`` tell
    whether that is a piece.
    """

    pieces: dict[str, tuple[float, tuple[int, ...]] | None]
    byte_ids: list[int]
    surface: list[bytes]
    steps: np.ndarray
    reached: np.ndarray
    scores: np.ndarray
    numbers: np.ndarray

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model that has a piece for every byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores, byte_ids, surface = {}, [0] * 256, []
    for number in range(model.vocab_size()):
        piece = model.id_to_piece(number).replace("▁", " ")
        if model.is_byte(number):
            byte_ids[int(piece[3:5], 16)] = number
            surface.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
            surface.append(b"")
        else:
            scores[piece] = (-float(np.log(len(scores) + 2)), (number,))
            surface.append(piece.encode())
    beginnings = {p[:n]: None for p in scores for n in range(1, len(p))}
    pieces = beginnings | scores
    place = {p: k for k, p in enumerate(["", *pieces])}
    steps = np.array([place[p[:-1]] * CHARACTERS + ord(p[-1]) for p in pieces], np.int64)
    order = np.argsort(steps)
    return Vocabulary(
        pieces, byte_ids, surface, steps[order], order + 1, np.array([-np.inf, *(x[0] if x else -np.inf for x in pieces.values())]),
        np.array([-1, *(x[1][0] if x else -1 for x in pieces.values())]))


def segmentations(vocabulary: Vocabulary, part: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``count`` best segmentations of ``part`` with their scores, best first.

    A character without a piece of its own is spelled in bytes.  Going back from the end, the best way on keeps the
    score foreseen for it, so only the ways not taken have to wait in the queue.
    """
    pieces, size = vocabulary.pieces, len(part)
    best, into = [0.0] + [-np.inf] * size, [[] for _ in range(size + 1)]
    for start in range(size):
        before, spelled = best[start], True
        for end in range(start + 1, size + 1):
            piece = pieces.get(part[start:end], False)
            if piece is False:
                break
            if piece:
                score = before + piece[0]
                into[end].append((score, start, piece))
                if score > best[end]:
                    best[end] = score
                if end == start + 1:
                    spelled = False
        if spelled:
            data = part[start].encode("utf-8", "surrogatepass")
            piece = (-BYTE_COST * len(data), tuple(vocabulary.byte_ids[b] for b in data))
            into[start + 1].append((before + piece[0], start, piece))
            best[start + 1] = max(best[start + 1], before + piece[0])
    ordered: set[int] = set()
    found, waiting, pushed = [], [(-best[size], 0, size, 0, 0.0, ())], 0
    while waiting and len(found) < count:
        _, _, at, choice, behind, ids = heapq.heappop(waiting)
        while at:
            ways = into[at]
            if at not in ordered:
                ways.sort(reverse=True)
                ordered.add(at)
            if choice + 1 < len(ways):
                pushed += 1
                heapq.heappush(waiting, (-ways[choice + 1][0] - behind, pushed, at, choice + 1, behind, ids))
            _, at, piece = ways[choice]
            behind, ids, choice = behind + piece[0], piece[1] + ids, 0
        found.append((behind, ids))
    return found


@dataclass
class Segmented:
    """Best segmentations of many parts: ids of part ``k`` are ``ids[ends[k]:ends[k + 1]]``."""

    ids: np.ndarray
    ends: np.ndarray
    score: np.ndarray
    loss: np.ndarray


def segment_all(vocabulary: Vocabulary, parts: list[str]) -> Segmented:
    """The best segmentation of each part, its score, and what the next best one loses."""
    done = [segment_some(vocabulary, parts[k:k + PARTS_AT_ONCE]) for k in range(0, len(parts), PARTS_AT_ONCE)]
    counts = np.concatenate([np.empty(0, np.int64), *(np.diff(d.ends) for d in done)])
    joined = [np.concatenate([np.empty(0), *(getattr(d, name) for d in done)]) for name in ("score", "loss")]
    return Segmented(np.concatenate([np.empty(0, np.int32), *(d.ids for d in done)]), np.concatenate([[0], np.cumsum(counts)]), *joined)


def segment_some(vocabulary: Vocabulary, parts: list[str]) -> Segmented:
    """As ``segment_all``, for a number of parts that fits in memory with all their pieces."""
    # Every part takes one place more than it has characters; no piece holds the character that fills it.
    letters = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    final = np.cumsum(sizes + 1) - 1
    first = final - sizes
    offset = np.arange(len(letters)) - np.repeat(first, sizes + 1)
    if offset.max(initial=0) < 1 << 15:
        offset = offset.astype(np.int16)  # sorts much faster
    inside = np.ones(len(letters), bool)
    inside[final] = False
    # Follow the beginnings of pieces from every character at once.
    at, length, whole = np.flatnonzero(inside), 0, np.zeros(len(letters), bool)
    state, arcs = np.zeros(len(at), np.int64), []
    while len(at):
        key = state * CHARACTERS + letters[at + length]
        k = np.minimum(np.searchsorted(vocabulary.steps, key), len(vocabulary.steps) - 1)
        on = vocabulary.steps[k] == key
        at, state, length = at[on], vocabulary.reached[k[on]], length + 1
        piece = vocabulary.numbers[state] >= 0
        arcs.append((at[piece], at[piece] + length, vocabulary.scores[state[piece]], vocabulary.numbers[state[piece]]))
        if length == 1:
            whole[at[piece]] = True
    at = np.flatnonzero(inside & ~whole)  # characters without a piece: one way over all their bytes
    n_bytes = 1 + (letters[at] > 0x7F) + (letters[at] > 0x7FF) + (letters[at] > 0xFFFF)
    arcs.append((at, at + 1, -BYTE_COST * n_bytes, -1 - letters[at]))
    start, end, score, number = map(np.concatenate, zip(*arcs))

    best, rest = np.full(len(letters), -np.inf), np.full(len(letters), -np.inf)
    best[first], rest[final] = 0.0, 0.0
    order = np.argsort(offset[start], kind="stable")
    for same in np.split(order, np.cumsum(np.bincount(offset[start]))[:-1]):
        np.maximum.at(best, end[same], best[start[same]] + score[same])
    order = np.argsort(-offset[end], kind="stable")
    for same in np.split(order, np.cumsum(np.bincount(offset[end])[::-1])[:-1]):
        np.maximum.at(rest, start[same], rest[end[same]] + score[same])

    into = np.full(len(letters), -1)
    ahead = best[start] + score
    top = np.flatnonzero(ahead == best[end])
    into[end[top]] = top
    used, now = [], final[sizes > 0]
    while len(now):
        used.append(into[now])
        now = start[into[now]]
        now = now[offset[now] > 0]
    used = np.sort(np.concatenate([np.empty(0, np.int64), *used]))
    used = used[np.argsort(start[used])]
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    other = np.ones(len(start), bool)
    other[used] = False
    loss = np.full(len(parts), np.inf)
    np.minimum.at(loss, part[start[other]], best[final][part[start[other]]] - (ahead + rest[end])[other])

    ids, counts = number[used], np.ones(len(used), np.int64)
    if (ids < 0).any():
        spelled = [[vocabulary.byte_ids[b] for b in chr(-1 - k).encode("utf-8", "surrogatepass")] if k < 0 else [k] for k in ids.tolist()]
        ids, counts = np.array([k for x in spelled for k in x]), np.array([len(x) for x in spelled])
    counts = np.bincount(part[start[used]], counts, len(parts)).astype(np.int64)
    return Segmented(ids.astype(np.int32), np.concatenate([[0], np.cumsum(counts)]), best[final], np.maximum(loss, 0))


def next_best(own: list[tuple[float, tuple[int, ...]]], ways: list[list[tuple[float, tuple[int, ...]]]],
              count: int) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
    """The ``count`` best ways to leave the best segmentation, as loss and changed places with their new ids.

    ``own`` has score and ids of the parts that may change, ``ways`` their best segmentations.
    """
    made: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
    for k, ((score, ids), options) in enumerate(zip(own, ways)):
        changes = [(score - s, {k: new}) for s, new in options if new != ids]
        made = heapq.nsmallest(count + 1, ((a + b, x | y) for a, x in made for b, y in [(0.0, {}), *changes]), key=lambda w: w[0])
    return [w for w in made if w[1]][:count]


def encode(docs: DataFrame, vocabulary: Vocabulary, best: int = 3) -> DataFrame:
    """The ``best`` segmentations of every whole text.

    Returns ``doc_id``, ``text_crc32``, ``ids`` and ``score`` of the best one, and ``others``: the score of each following
    one and where it differs (``dropped`` ids from position ``at`` on are replaced).  ``reads_back`` tells whether the
    ids, decoded, give the text again.  Null and empty texts have no ids, repeated rows stay, other columns are ignored
    and an empty table gives an empty result.
    """
    change = pa.struct([("at", pa.int32()), ("dropped", pa.int32()), ("ids", pa.list_(pa.int32()))])
    others_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def runners_up(parts: list[str], held: np.ndarray, known: Segmented) -> list[dict]:
        """The following segmentations of one text; only the parts that are cheapest to change can take part."""
        cheap = np.sort(np.argsort(known.loss[held], kind="stable")[:best - 1])
        own = [(known.score[k], tuple(known.ids[known.ends[k]:known.ends[k + 1]].tolist())) for k in held[cheap]]
        ways = [segmentations(vocabulary, parts[k], best) for k in held[cheap]]
        at, total = np.concatenate([[0], np.cumsum(np.diff(known.ends)[held])]), known.score[held].sum()
        return [{"score": total - loss, "changes": [{"at": at[cheap[k]], "dropped": len(own[k][1]), "ids": new} for k, new in changes.items()]}
                for loss, changes in next_best(own, ways, best - 1)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index: defaultdict[str, int] = defaultdict()
            index.default_factory = index.__len__
            texts = []
            for text in batch.column(2):
                text = text.as_py()
                found = PART.findall(" " + text) if text else []
                texts.append(np.fromiter(map(index.__getitem__, found), np.int64, len(found)))
            parts = list(index)
            known = segment_all(vocabulary, parts)
            others = [runners_up(parts, held, known) if len(held) and best > 1 else [] for held in texts]
            counts = np.diff(known.ends)
            ids = [known.ids[np.repeat(known.ends[held] - np.cumsum(counts[held]) + counts[held], counts[held]) + np.arange(counts[held].sum())]
                   for held in texts]
            reads_back = [vocabulary.decode(own.tolist()) == text.as_py() for own, text in zip(ids, batch.column(2))]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids]))),
                 pa.array([known.score[held].sum() for held in texts], pa.float64()), pa.array(others, others_type),
                 pa.array(reads_back, pa.bool_())],
                ["doc_id", "text_crc32", "ids", "score", "others", "reads_back"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), text.alias("text")).mapInArrow(work, ENCODED)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``text_crc32``, ``n_pieces``, ``score`` and the ``text`` read back from ``ids`` for every encoded row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            texts = [vocabulary.decode(row.values.to_numpy(zero_copy_only=False).tolist()) for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([len(x) for x in ids], pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "text_crc32", "score", "n_pieces", "text"])

    return encoded.select("doc_id", "text_crc32", "score", "ids").mapInArrow(
        work, "doc_id long, text_crc32 long, score double, n_pieces long, text string")
