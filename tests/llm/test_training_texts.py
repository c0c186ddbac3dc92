"""Hard negatives, quality scores and fill-in-the-middle texts on small invented rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import infill, negatives, text_classifier


def brute_negatives(rows, positives=5, most=10):
    """Expected rows by comparing each anchor with everything."""
    whole = {k: (label, [int(np.floor(256 * x)) for x in v]) for k, v, label in rows}
    out = []
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), k, own) for k, (own, w) in whole.items() if k != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(k, -s) for s, k, own in scored if own != label and -30 * p <= -100 * s <= -90 * p]
            out += [(a, positive, r, k, -p, s) for r, (k, s) in enumerate(inside[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("groups", [None, (7, 2)])
def test_hard_negatives_agree_with_all_pairs(spark, monkeypatch, groups):
    if groups:  # many small groups of rows and anchors
        monkeypatch.setattr(negatives, "MOST_ROWS", 300 // groups[0])
        monkeypatch.setattr(negatives, "MOST_ANCHORS", 30 // groups[1])
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 20))
    points = middles[rng.integers(0, 6, 300)] + 0.6 * rng.normal(size=(300, 20))
    points[100:140] = points[100]  # equal vectors tie
    rows = [(k, [float(x) for x in p], int(k * 7 % 5)) for k, p in enumerate(points)]
    rows += [(300 + k, [float(x) for x in p[:3]], k % 2) for k, p in enumerate(points[:30])]  # another length
    odd = [(1000, None, 1), (1010, [1.0] * 20, None), (1020, [float("nan")] * 20, 1), (1030, [1.0] * 19 + [None], 1), (1040, [], 1),
           (1050, [float("inf")] * 20, 1), (None, [1.0] * 20, 1), (1060, [1e30] * 20, 1), rows[10]]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows + odd, schema).withColumns({"score": F.lit("mine"), "slot": F.lit(1)})
    out = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = brute_negatives(rows)
    assert len(expected) > 500 and sorted(map(tuple, out.collect())) == expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0


def test_scan_drops_only_rows_that_cannot_win():
    rng = np.random.default_rng(2)
    columns = rng.integers(-90, 90, (40, 500))
    ends = np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
    for k in range(20):
        anchor = rng.integers(-90, 90, 40) * (rng.random(40) < 0.3)
        exact = anchor @ columns
        top = int(np.sort(exact)[-40 - k])
        found, scores = negatives.scan(columns, ends, anchor, np.arange(500), np.array([[-10**9, 10**9], [top - 5000, top]]), 6)
        assert (exact[found] == scores).all() and len(found) < 60
        for rows in (np.argsort(-exact, kind="stable")[:6], [r for r in np.argsort(-exact, kind="stable") if top - 5000 <= exact[r] <= top][:6]):
            assert set(rows) <= set(found)


def test_quality_scores_on_held_out_rows(spark):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(1000):  # invented texts; a third are junk of three kinds
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40)]
        if k % 3 == 0:
            words = [[w + "##" for w in words], [words[0]] * 40, [w.upper() + "!!" for w in words]][k // 3 % 3]
        rows.append((k, " ".join(words), int(k % 3 > 0)))
    table = spark.createDataFrame([*rows, rows[7], (5000, None, None), (5001, "", 1), (None, "abc " * 40000, 0)],
                                  "doc_id long, text string, quality int").withColumn("score", F.lit("mine"))
    out = text_classifier.classify(table, table).collect()
    judged = [r for r in out if r.held_out and r.doc_id is not None and r.doc_id < 5000]
    assert len(out) == 1004 and len(judged) > 150
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in judged) >= 0.98 * len(judged)
    assert all(0 <= r.score <= 1 for r in out)
    assert text_classifier.classify(table.limit(0), table).count() == 0
    assert {r.score for r in text_classifier.classify(table, table.limit(0)).collect()} == {0.5}


def test_leader_matches_its_closed_form():
    leader, rng = text_classifier.Leader(), np.random.default_rng(0)
    slopes = squares = pulls = 0.0
    for _ in range(50):  # one weight, written out
        value, label = rng.random(), int(rng.random() < 0.7)
        w = leader.weights(np.array([3]))[0]
        g = (1 / (1 + np.exp(-w * value)) - label) * value
        pulls += (np.sqrt(squares + g * g) - np.sqrt(squares)) / text_classifier.LEARNING_RATE * w
        slopes, squares = slopes + g, squares + g * g
        leader.learn(np.array([3]), np.array([value]), label, 1.0)
        z = slopes - pulls
        shrunk = max(abs(z) - text_classifier.L1, 0) * -np.sign(z)
        expected = shrunk / ((text_classifier.SMOOTHING + np.sqrt(squares)) / text_classifier.LEARNING_RATE + text_classifier.L2)
        assert leader.weights(np.array([3]))[0] == pytest.approx(expected)


def test_fill_in_middle(spark):
    texts = [None, "", " ", "one", " one\n", "a <P> b", "é漢 𝒳 x\n\n", "back$1 \\slash <", "S> <P", "tail <S", " no break ", "w " * 60000]
    rows = [(k, texts[k % len(texts)]) for k in range(240)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "null id here")], "doc_id long, text string").withColumns(
        {"n": F.lit("mine"), "form": F.lit("mine")})
    out = infill.fill_in_middle(docs).select("*", infill.restored().alias("back")).collect()
    assert len(out) == 242 and infill.fill_in_middle(docs.limit(0)).count() == 0
    for r in out:
        text = (texts[r.doc_id % len(texts)] if r.doc_id is not None else "null id here") or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or "<P>" in text or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        wanted = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n, r.form, r.output, r.back, r.prefix_chars, r.middle_chars) == (len(units), form, wanted, text, *sizes)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
