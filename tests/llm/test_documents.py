"""Document operators on small invented texts, compared with plain-Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import mixing, quality, secret_scan, sharding, simhash

SCHEMA = "doc_id long, text string, source string, component_id string"
PROSE = "The river ran past the old mill and the children watched it from the bridge until the evening came.\n"
# Invented texts; the credentials are made up for the test.
TEXTS = [
    None, "", " \n\t", "one", "one two", PROSE * 3, PROSE * 3, PROSE + "Home | Shop | Cart\n" * 4, "a b c d e f g h " * 40,
    "password = hunter2hunter2 and deadbeefdeadbeef", "é漢字 " * 30, PROSE.replace("river", "stream") * 3, "word. " * 5000,
    " ".join(f"word{k}" for k in range(3000)) + ".",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row twice, one column with a name that results use


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(docs, none):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if not words:
            return 0
        parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {k: brute(t) for k, t in enumerate(TEXTS)}
    assert len(rows) == len(TEXTS) + 1 and {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    group = {k: k for k in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicate_groups(none).count() == 0
    assert simhash.one_per_group(docs).columns == docs.columns


def test_long_index_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    prints = spark.createDataFrame([(k, k) for k in range(200)], "id long, bits long")
    groups = simhash.connected_components(simhash.fingerprint_links(prints))
    assert groups.where("component = 0").count() == 200


def test_any_five_positions_hold_a_key():
    for size in (3, 4, 5):
        assert simhash.covering_positions(5, size)


def test_line_cleaning(docs, none):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        inside = {j for k, w in enumerate(windows) if seen[w] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert {k: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for k, r in rows.items()} == {
        k: brute(t) for k, t in enumerate(TEXTS)}
    assert rows[7].clean_text == PROSE and rows[13].kept and not rows[8].kept and not rows[0].kept
    assert quality.judge(none).count() == 0


def test_indented_menus_are_page_furniture(spark):
    text = PROSE + "    Home\n\t\tAbout us\n" + PROSE
    row = quality.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == PROSE + PROSE


def brute_secrets(text):
    """Base spans by plain scanning, without the operator's patterns."""
    text, found = text or "", []
    value = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-")
    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:at + len(n)].lower() == n), None)
        end = at + len(name or "")
        if name:
            end += text[end:end + 1] in ('"', "'") and len(text) > end
            while text[end:end + 1] == " ":
                end += 1
            if text[end:end + 1] in (":", "=") and end < len(text):
                end += 1
                while text[end:end + 1] == " ":
                    end += 1
                end += text[end:end + 1] in ('"', "'") and len(text) > end
                start = end
                while text[end:end + 1] in value and end < len(text):
                    end += 1
                if end > start:
                    found += [(at, 0, end, "assign")] if end - start >= 12 else []
                    at = end
                    continue
        at += 1
    for order, kind, lead, letters, least in ((1, "access", "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 18), (2, "hex", "", set("0123456789abcdef"), 16)):
        at = 0
        while at < len(text):
            end = at + len(lead)
            while text.startswith(lead, at) and text[end:end + 1] in letters and end < len(text):
                end += 1
            if end - at >= least:
                found.append((at, order, end, kind))
            at = end if text.startswith(lead, at) and end > at + len(lead) else at + 1
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets(spark, docs, none, tmp_path):
    # Made-up credentials, some too short to count.
    parts = ["password = hunter2hunter2", "Token:'abc'", "api_key=\"ABCDEFGH12345\"", "AKIAABCDEFGHIJ1234", "AKIA12", "deadbeefdeadbeef00", "é漢",
             "secret : aaaaaaaaaaaaaaaaaaaaaa", "word", "passwd=", "APIKEY=xxxxxxxxxxxxxxxx", "0123456789abcde", " ", "\n"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(parts, k=8)) for _ in range(200))]
    mixed = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = secret_scan.Ledger(spark, str(tmp_path / "ledger"))
    for r in secret_scan.findings(mixed, ledger).collect():
        assert [tuple(s) for s in r.spans if s.kind in secret_scan.BASE_KINDS] == brute_secrets(texts[r.doc_id])
    rows = {r.doc_id: r.spans for r in secret_scan.findings(docs, ledger).collect()}
    assert [tuple(s) for s in rows[9]] == [("assign", 0, 25), ("hex", 30, 46)]
    assert not any(spans for k, spans in rows.items() if k != 9)
    clashing = docs.withColumns({c: F.lit("mine") for c in ("covered", "blob", "row", "content_blob")})
    masked = secret_scan.redact(clashing, ledger)
    assert masked.where("doc_id = 9").select("text", "covered", "blob", "row").first() == ("[SECRET] and [SECRET]", "mine", "mine", "mine")
    assert masked.columns == clashing.columns and masked.where("doc_id = 0").first().text is None
    assert masked.count() == docs.count() and secret_scan.findings(none, ledger).count() == 0


def test_only_unseen_texts_are_scanned(spark, docs, tmp_path, monkeypatch):
    ledger = secret_scan.Ledger(spark, str(tmp_path))
    parts = lambda: sorted(spark.read.parquet(str(p)).count() for p in tmp_path.iterdir())
    ledger.add(docs.where("doc_id < 9"))
    assert parts() == [7]  # null and empty are one text, and so are the two copies
    assert {r.doc_id: len(r.spans) for r in secret_scan.findings(docs, ledger).collect()}[9] == 2
    assert parts() == [5, 7]
    secret_scan.findings(docs, secret_scan.Ledger(spark, str(tmp_path)))
    assert parts() == [5, 7]
    monkeypatch.setattr(secret_scan, "RULES_VERSION", "newer")
    secret_scan.findings(docs, ledger)
    assert parts() == [5, 7, 12]


def test_mix_meets_targets(spark, docs, none):
    many = spark.range(4000).selectExpr("id doc_id", "repeat('w ', cast(id % 50 as int)) text", "concat('s', cast(sqrt(id) / 10 as int)) source")
    rows = mixing.mix(many).toPandas()
    assert (rows["taken"] <= 2 * rows["size"]).all() and len(rows) == 4000
    own = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert ((own["taken"] - own["target"]).abs() <= 0.02 * own["target"] + 4).all()
    assert own["target"].sum() == pytest.approx(1.5 * own["size"].sum()) and (own["target"] <= 2 * own["size"]).all()
    assert rows.sort_values("doc_id")["taken"].tolist() == mixing.mix(many).toPandas().sort_values("doc_id")["taken"].tolist()
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(none).count() == 0
    assert mixing.apply_mix(docs).columns == docs.columns


def test_blocks_go_by_highest_quotients(spark):
    sizes = [(k, f"s{k:02d}", (k % 7 + 1) * 10 ** (k % 5 + 1) + k) for k in range(30)]
    targets = mixing.with_blocks(mixing.source_targets(spark.createDataFrame(sizes, "doc_id long, source string, size long")), 2000)
    rows, expected = targets.collect(), {}
    for size in {r.block_size for r in rows}:
        alike = sorted((r for r in rows if r.block_size == size), key=lambda r: r.place)
        got = dict.fromkeys([r.place for r in alike], 0)
        for _ in range(round(sum(r.target for r in alike) / size)):  # one block at a time to the highest quotient
            able = [r for r in alike if got[r.place] < 2 * r.n_blocks]
            got[max(able, key=lambda r: (r.target / (2 * got[r.place] + 1), -r.place)).place] += 1
        expected |= {k: n for k, n in got.items() if n}
    assert {r.place: r.quota for r in mixing.block_quotas(targets, 2.0).collect()} == expected
    assert len({r.block_size for r in rows}) > 4


def test_small_sources_meet_targets_beside_a_huge_one(spark):
    docs = spark.range(2060).selectExpr("id doc_id", "repeat('w ', 100) text", "if(id < 2000, 'huge', concat('small', id % 20)) source")
    rows = mixing.mix(docs, blocks=64).toPandas()
    own = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((own["taken"] - own["target"]).abs() <= 0.02 * own["target"]).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    assert mixing.apply_mix(docs, blocks=64).where("source != 'huge'").select("doc_id").distinct().count() == 60


def test_every_shard_of_a_mix_gets_its_quota_of_each_source(spark):
    docs = spark.range(600).selectExpr("id doc_id", "repeat('w ', 100) text", "if(id < 590, concat('large', id % 2), 'small') source")
    rows = mixing.mix(docs, blocks=900, shards=8).collect()
    words = Counter()
    for r in rows:
        assert r.taken == sum(s.words for s in r.shards) and all(0 <= s.first < s.first + s.words <= r.size for s in r.shards)
        for s in r.shards:
            words[r.source, s.shard] += s.words
    for source, block in (("large0", 100), ("large1", 100), ("small", 15)):
        own = [words[source, k] for k in range(8)]
        target = next(r.target for r in rows if r.source == source)
        assert all(abs(n - target / 8) <= 2 * block for n in own)


def test_shards_are_even_and_slots_dense(spark, docs, none):
    many = spark.range(6000).selectExpr("id doc_id", "if(id % 3 = 0, 'same text', repeat('w', cast(id % 90 as int))) text")
    rows = sharding.assign_shards(many, 24).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert len(rows) == 6000 and size.max() - size.min() <= 300 and len(size) == 24
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert sharding.assign_shards(docs, 3).count() == docs.count() and sharding.assign_shards(none, 3).count() == 0
