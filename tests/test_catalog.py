"""The versioned catalogue: merges, replays, restarts, corrections and integrity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.dedup import conform_schema
from shelfwise.plans import catalog

RAW = "raw_id bigint, product_name string, price_raw bigint, scraped_at timestamp"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_price_change_opens_a_version_and_archives_the_old(spark, tmp_path):
    t1, t2 = dt.datetime(2025, 9, 1, 1), dt.datetime(2025, 9, 7, 1)
    rows = [(1, "Asus Vivobook 14 X1404", 14_900_000, t1), (2, "Acer Swift 3", 9_000_000, t1),
            (3, "Asus Vivobook 14 X1404", 15_000_000, t2), (4, "acer swift 3", 9_000_000, t2)]
    store = catalog.CatalogStore(spark, str(tmp_path / "cat"))
    results = catalog.replay_history(spark, _raw(spark, rows), store)
    assert [r.counters for r in results][1] == {"new_products": 0, "price_updates": 1, "attribute_updates": 1,
                                                "discontinued": 0, "unchanged": 0, "duplicates_in_raw": 0}
    history = {r.product_name: r.price_raw for r in store.history().collect()}
    active = {r.product_name: r.price_raw for r in store.active().collect()}
    assert history == {"Asus Vivobook 14 X1404": 14_900_000, "Acer Swift 3": 9_000_000}
    assert active == {"Asus Vivobook 14 X1404": 15_000_000, "acer swift 3": 9_000_000}
    events = {(r.change_type, r.old_price_raw, r.new_price_raw) for r in store.changes().where("run_id = 2").collect()}
    assert ("price_update", 14_900_000, 15_000_000) in events


def test_vanish_and_return_and_restart(spark, tmp_path):
    t = [dt.datetime(2025, 9, d, 1) for d in (1, 7, 13)]
    rows = [(1, "Dell Vostro 3430", 8_000_000, t[0]), (2, "Dell Vostro 3430", 8_000_000, t[2]),
            (3, "HP 14s", 5_000_000, t[1])]
    raw = _raw(spark, rows)
    store = catalog.CatalogStore(spark, str(tmp_path / "cat"))
    catalog.replay_history(spark, raw, store, crawls=t[:2])
    assert len(store.committed()) == 2
    again = catalog.replay_history(spark, raw, store)
    assert len(again) == 1 and len(store.committed()) == 3
    assert catalog.replay_history(spark, raw, store) == []
    dell = store.versions().where(F.col("product_name") == "Dell Vostro 3430").orderBy("valid_from").collect()
    assert [(v.valid_from, v.valid_to, v.is_active) for v in dell] == [(t[0], t[1], 0), (t[2], None, 1)]
    kinds = [r.change_type for r in store.changes().orderBy("run_id", "id").collect()]
    assert kinds.count("discontinued") == 2 and kinds.count("new") == 3


def test_listings_that_stay_as_they_were_are_dropped_before_open_versions_are_looked_up(spark):
    none = catalog.empty_versions(spark)
    found = catalog.successive_changes(none, none.withColumn("step", F.lit(1)), 3)
    steps = [line.strip(" +-:").split(" ")[0] for line in found._jdf.queryExecution().analyzed().toString().splitlines()]
    lookup, comparison = (i for i, step in enumerate(steps) if step == "Window")
    assert "Filter" in steps[lookup:comparison]


def test_crawls_merged_in_one_pass_give_what_merging_one_by_one_gives(spark, tmp_path):
    t = [dt.datetime(2025, 9, d, 1) for d in (1, 7, 13, 19, 25)]
    seen = {"Dell Vostro 3430": [8, 8, 8, 9, 9], "HP 14s": [5, None, 5, 5, None], "Acer Swift 3": [None, 7, None, None, 7],
            "Asus Vivobook 14": [6, 6, 6, 6, 6], "MSI Modern 14": [4, 3, 4, None, None]}
    rows = [(10 * i + j, name.upper() if j == 2 else name, price and price * 1_000_000, t[j])
            for i, (name, prices) in enumerate(seen.items()) for j, price in enumerate(prices) if price]
    rows += [(90, " ", 1, t[2]), (91, "HP 14s ", 5_000_000, t[3])]
    at_once, one_by_one = (catalog.CatalogStore(spark, str(tmp_path / name)) for name in ("once", "single"))
    raw = _raw(spark, rows)
    results = catalog.replay_history(spark, raw, at_once)
    for n in range(1, 6):
        catalog.replay_history(spark, raw, one_by_one, crawls=t[:n])
    for table in ("versions", "history", "active", "changes", "ledger"):
        a, b = ([sorted(map(str, getattr(store, table)().collect()))] for store in (at_once, one_by_one))
        assert a == b, table
    assert len(results) == 5 and len({r["changes"].rpartition("/")[0] for r in at_once.committed()}) == 1
    merged = catalog.classify(one_by_one.active(one_by_one.committed()[:3]), catalog.open_versions(
        catalog.snapshot_rows(spark, one_by_one.committed()[3]["snapshot"]), catalog.ts("2025-09-19T01:00:00Z")))
    fourth = {(r.product_hash, r.change_type, r.details_json) for r in at_once.changes().where("run_id = 4").collect()}
    assert fourth == {(r.product_hash, r.change_class, r.details_json) for r in merged.where("change_class <> 'unchanged'").collect()}


def test_a_run_without_changes_and_a_withdrawal_that_reuses_snapshots(spark, tmp_path):
    t = [dt.datetime(2025, 9, d, 1) for d in (1, 7, 13)]
    raw = _raw(spark, [(i, "HP 14s", price, at) for i, (price, at) in enumerate(zip((5, 5, 6), t))])
    store, repaired = (catalog.CatalogStore(spark, str(tmp_path / name)) for name in ("all", "repaired"))
    results = catalog.replay_history(spark, raw, store)
    assert [r.counters["unchanged"] for r in results] == [0, 1, 0] and store.history().count() == 1
    repaired.continue_from(store)
    repaired.withdraw("2025-09-01T01:00:00Z")
    catalog.replay_history(spark, raw, repaired)
    assert [(v.valid_from, v.valid_to) for v in repaired.versions().orderBy("valid_from").collect()] == [(t[1], t[2]), (t[2], None)]
    assert not (tmp_path / "repaired" / "snapshots").exists()


def test_refresh_refuses_an_empty_snapshot_and_missing_columns(spark, tmp_path):
    store = catalog.CatalogStore(spark, str(tmp_path / "cat"))
    with pytest.raises(ValueError):
        catalog.catalog_refresh(spark, _raw(spark, [(1, "  ", 5, None)]), store)
    with pytest.raises(ValueError):
        conform_schema(spark.createDataFrame([(1, "x")], "id int, name string"), F.current_timestamp())


def test_replay_has_one_open_version_per_key_and_no_overlaps(spark, small):
    versions = jobs.catalog_history_replay(spark, small)
    assert jobs.multi_active_keys(spark, small).count() == 0
    rows = versions.orderBy("product_hash", "valid_from").collect()
    for a, b in zip(rows, rows[1:]):
        if a.product_hash == b.product_hash:
            assert a.valid_to is not None and a.valid_to <= b.valid_from


def test_correct_prices_updates_in_place(spark, small):
    fixed = jobs.correct_prices(spark, small)
    assert fixed.where("corrected").count() >= 1
    assert fixed.count() == jobs.catalog_refresh(spark, small).count()


def test_interrupted_price_correction_leaves_the_catalogue_and_can_be_repeated(spark, tmp_path):
    at = dt.datetime(2025, 9, 1, 1)
    store = catalog.CatalogStore(spark, str(tmp_path / "cat"))
    catalog.replay_history(spark, _raw(spark, [(1, "Dell Vostro 3430", 8_000_000, at), (2, "HP 14s", 5_000_000, at)]), store)
    key = store.active().where("product_name = 'HP 14s'").first().product_hash

    def fix(number, price):
        return spark.createDataFrame([(number, key, price, at)], "correction_id long, product_hash string, price_raw long, corrected_at timestamp")

    def prices():
        return sorted(r.price_raw for r in store.active().collect())

    broken = fix(1, 6_000_000).withColumn("price_raw", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        catalog.correct_store_prices(store, broken, "first")
    assert prices() == [5_000_000, 8_000_000]
    assert catalog.correct_store_prices(store, fix(1, 6_000_000), "first").where("corrected").count() == 1
    assert prices() == [6_000_000, 8_000_000]
    catalog.correct_store_prices(store, fix(2, 7_000_000), "second")
    catalog.correct_store_prices(store, fix(1, 6_000_000), "first")
    assert prices() == [7_000_000, 8_000_000]


def test_key_set_operations(spark):
    from shelfwise.plans.catalog import discontinued_products, key_difference, new_products
    active = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "product_hash string, v int")
    snap = spark.createDataFrame([("b", 9), ("c", 8)], "product_hash string, v int")
    assert [r.product_hash for r in new_products(snap, active).collect()] == ["c"]
    assert [r.product_hash for r in discontinued_products(active, snap).collect()] == ["a"]
    assert [r.product_hash for r in key_difference(active, snap).collect()] == ["a"]
