"""The corpus pipeline from end to end on small invented tables."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, root, docs, labels):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def test_decisions_take_effect(spark, tmp_path):
    rng, docs, labels = np.random.default_rng(8), [], []
    words = ["".join(rng.choice(list("abcdefghijkl"), 6)) for _ in range(900)]
    for k in range(600):  # invented texts; every fifth holds a made-up insult
        text = " ".join([*rng.choice(words, 60), *(["grumbletwit"] * 3 if k % 5 == 0 else [])])
        docs.append((k, text, "en", f"s{k % 3}", len(text)))
        labels.append((k, 1, int(k % 5 == 0)))
    secret = "password = hunter2hunter2"  # made up
    docs += [(1000, docs[1][1], None, None, None), docs[2], (1001, docs[3][1] + " " + secret, "en", None, 1), (1002, None, None, None, None),
             (1003, "", "en", "s1", 0), (None, "a text without an id that stays", "en", "s2", 1)]
    write_tables(spark, tmp_path, docs, labels)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    mild = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    kept = corpus_pipeline.drop_near_duplicates(spark, mild, str(tmp_path))
    ids, clean = {r.doc_id for r in kept.collect()}, {k for k in range(600) if k % 5}
    assert len(clean - ids) <= 0.02 * len(clean) and len(ids & (set(range(600)) - clean)) <= 2
    assert 1000 not in ids and 1002 in ids and 1003 not in ids and None in ids
    assert kept.columns == docs.columns and kept.where("doc_id = 2").count() == 1 and mild.where("doc_id = 2").count() == 2
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).where("doc_id = 1001").first()
    assert masked.text.endswith("[SECRET]") and masked.n_chars == len(masked.text)

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} <= ids and all(r.reads_back for r in rows)
    assert {1002, None} <= {r.doc_id for r in rows}


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
