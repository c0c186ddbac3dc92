"""Chats, URL lists, embeddings, pieces and toxicity on small invented rows."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import chat, pieces, toxicity, url_lists, vectors


def test_events_fold_into_messages_and_markup_reads_back(spark):
    # Made-up chat turns, with control strings inside texts.
    rows = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 2, 1, "delta", "user", "lo <|im_end|> <\\s> </s>"), (1, 3, 2, "delta", "assistant", "draft"),
        (1, 4, 2, "restart", "assistant", None), (1, 5, 2, "delta", "assistant", "[INST] ok"), (1, 6, 1, "edit", "user", "Hi <|im_start|>"),
        (2, 1, 1, "delta", None, None),
    ]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string"))
    got = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(F.col("formatted")).alias("read"),
                                            chat.learned_text(F.col("segments")).alias("learned"), "formatted").collect()}
    assert [tuple(t) for t in got[1].read] == [("user", "Hi <|im_start|>"), ("assistant", "[INST] ok")]
    assert got[1].learned == "[INST] ok" and got[1].formatted.count(chat.TURN) == 2
    assert [tuple(t) for t in got[2].read] == [("", "")]


def test_lists_apply_as_of_the_fetch(spark):
    changes = spark.createDataFrame([("bad.org", "block", 1), ("bad.org", "remove", 5), ("bad.org/ok", "allow", 2), (None, "block", 1)],
                                    "pattern string, action string, dated_at int")
    captures = spark.createDataFrame(
        [("http://www.bad.org/x", 0), ("http://a.bad.org/x", 1), ("http://bad.org/ok/1", 3), ("http://bad.org/x", 5), (None, 3), ("http://bad.org/x", 4), ("http://bad.org/x", 4)],
        "url string, fetched_at int")
    captures = captures.withColumn("allowed", F.lit("mine"))
    out = url_lists.judge_captures(captures, changes)
    assert out.columns == ["url", "fetched_at", "matched_pattern", "matched_action", "allowed"]
    assert url_lists.judge_captures(captures.limit(0), changes).count() == 0
    assert url_lists.judge_captures(captures, changes.limit(0)).where("allowed").count() == captures.count()
    assert sorted((r.fetched_at, r.allowed) for r in out.collect()) == [
        (0, True), (1, False), (3, True), (3, True), (4, False), (4, False), (5, True)]


@pytest.mark.parametrize("label", ["int", "smallint", "string", "double"])
def test_near_vectors_agree_with_all_pairs(spark, monkeypatch, label):
    for name, small in (("BLOCK", 4), ("LEAF", 8), ("MOST_BLOCKS", 5)):
        monkeypatch.setattr(vectors, name, small)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    points = [*base, *(base[:40] + 0.05 * rng.normal(size=(40, 8))), *(np.repeat(base[:1], 30, axis=0) + 0.01 * rng.normal(size=(30, 8))),
              *np.repeat(base[1:2], 50, axis=0), *np.repeat(base[2:7, :3], 3, axis=0)]  # equal vectors, and another length
    rows = [(k, [float(x) for x in p], k % 2) for k, p in enumerate(points)]
    odd = [(500, None, 1), (501, [0.0] * 8, 1), (502, [float("nan")] * 8, 1), (503, rows[0][1], None), (504, [0.0] * 8, 1),
           (505, [], 1), (506, [float("inf")] * 8, 1), (507, [1.0] * 7 + [None], 1)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, label int").withColumns(
        {"label": F.col("label").cast(label), "point": F.lit("mine"), "n": F.lit(1)})
    out = vectors.near_duplicate_vectors(table)
    got = {r.vec_id: (r.n_links, r.component_id) for r in out.collect()}
    near = np.zeros((len(points), len(points)), bool)
    for a, p in enumerate(points):
        for b, q in enumerate(points):
            near[a, b] = a != b and (a - b) % 2 == 0 and len(p) == len(q) and p @ q / np.linalg.norm(p) / np.linalg.norm(q) >= 0.98
    group = np.arange(len(points))
    for _ in points:
        group = np.minimum(group, np.where(near, group[None, :], 9999).min(axis=1))
    assert got == {k: (int(near[k].sum()), int(group[k])) for k in range(len(points))} | {k: (0, k) for k in range(500, 508)}
    assert out.count() == len(got) and vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def ways(vocabulary, part):
    """All segmentations of a short part, best first."""
    if not part:
        return [(0.0, ())]
    out = []
    for end in range(1, len(part) + 1):
        if piece := vocabulary.pieces.get(part[:end]):
            out += [(piece[0] + s, piece[1] + ids) for s, ids in ways(vocabulary, part[end:])]
    if not vocabulary.pieces.get(part[0]):
        spelled = tuple(vocabulary.byte_ids[b] for b in part[0].encode())
        out += [(s - pieces.BYTE_COST * len(spelled), spelled + ids) for s, ids in ways(vocabulary, part[1:])]
    return sorted(out, reverse=True)


def test_pieces(spark):
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    parts = [" hello", "  thought", "a▁b", "\n", "x\ty", " 漢é"]
    known = pieces.segment_all(vocabulary, parts)
    for k, part in enumerate(parts):
        every = ways(vocabulary, part)
        found = pieces.segmentations(vocabulary, part, 4)
        assert [s for s, _ in found] == pytest.approx([s for s, _ in every[:4]])
        assert known.score[k] == pytest.approx(every[0][0])
        assert len(every) == 1 or known.loss[k] == pytest.approx(every[0][0] - every[1][0])
    texts = [None, "", " ", "Hello  world▁\n\n", "\x00 é漢\t", "long " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode(docs, vocabulary)
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert all(r.reads_back for r in encoded.collect())
    unreadable = replace(vocabulary, surface=[b"?"] * len(vocabulary.surface))
    assert [r.doc_id for r in pieces.encode(docs, unreadable).where("reads_back").collect()] == [0, 1]


def test_marginals_agree_with_a_plain_pass_over_whole_texts():
    rng = np.random.default_rng(6)
    lengths = np.array([500, 1, 0, 63, 64, 65, 0, 2, 1300])
    weights, steps = rng.normal(-1, 3, lengths.sum()), np.array([-2.0, 0.3, 1.5])
    p, expected = toxicity.chain_odds(np.exp(weights), toxicity.first_words(lengths), np.exp(steps))
    step = np.exp(np.array([[0, steps[0]], [steps[1], steps[2]]]))
    wanted, counts, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        emit = np.stack([np.ones(n), np.exp(weights[start:start + n])], axis=1)
        start += n
        ahead, back = emit.copy(), np.ones((n, 2))
        for t in range(1, n):
            ahead[t] = emit[t] * (ahead[t - 1] @ step)
            ahead[t] /= ahead[t].sum()
        for t in range(n - 2, -1, -1):
            back[t] = step @ (emit[t + 1] * back[t + 1])
            back[t] /= back[t].sum()
            pair = ahead[t][:, None] * step * (emit[t + 1] * back[t + 1])
            counts += pair / pair.sum()
        both = ahead * back
        wanted += (both[:, 1] / both.sum(axis=1)).tolist()
    assert np.allclose(p, wanted) and np.allclose(expected, [counts[0, 1], counts[1, 0], counts[1, 1]])


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(1)
    plain = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(1200):  # invented texts: every fourth holds made-up insults
        words = list(rng.choice(plain, 60))
        if k % 4 == 0:
            for at in rng.integers(0, 60, 3):
                words[at] = rng.choice(["grumbletwit", "snorkwad"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    table = spark.createDataFrame([*rows, (5000, None, None)], "doc_id long, text string, toxic int")
    out = toxicity.toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    judged = [r for r in out if r.held_out and r.doc_id < 5000]
    assert len(out) == 1201 and sum(r.predicted == (r.doc_id % 4 == 0) for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in out)

    # Rows keep all their columns, also one named like the score; repeated and null rows stay.
    more = table.select("doc_id", F.lit("mine").alias("score"), "text")
    more = more.union(more.where("doc_id in (1, 5000)"))
    clean = toxicity.without_toxic(more, table.select("doc_id", "toxic"))
    kept = [r.doc_id for r in clean.collect()]
    assert clean.columns == ["doc_id", "score", "text"] and {r.score for r in clean.collect()} == {"mine"}
    assert kept.count(1) == 2 and kept.count(5000) == 2
    assert set(kept) == {r.doc_id for r in out if not r.predicted}
    assert toxicity.without_toxic(more.limit(0), table.select("doc_id", "toxic")).count() == 0


def test_long_texts_are_scored_in_portions(monkeypatch):
    monkeypatch.setattr(toxicity, "TEXT_AT_ONCE", 10)
    texts = ["a" * 4, None, "b" * 25, "", "c" * 3, "d" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    parts = [p.column(0).to_pylist() for p in toxicity.portions([batch, batch.slice(0, 0)], 0)]
    assert sum(parts, []) == texts and len(parts) > 3
    assert all(sum(len(t or "") for t in p[1:]) < 10 for p in parts)
