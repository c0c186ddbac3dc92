"""Catalogues, streams and observations go on when their tables get new files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs, schemas
from shelfwise.plans import catalog
from shelfwise.session import use_work_subfolder

TIMES = [dt.datetime(2025, 9, d, 1) for d in (1, 7, 13, 19)]
SHOWN = ["product_name", "price_raw", "valid_from", "valid_to"]


@pytest.fixture
def root(spark, tmp_path):
    """An empty folder for tables, with a work folder of its own."""
    before = spark.conf.get("spark.shelfwise.workDir", None)
    use_work_subfolder(spark, tmp_path.name)
    yield str(tmp_path)
    if before is None:
        spark.conf.unset("spark.shelfwise.workDir")
    else:
        spark.conf.set("spark.shelfwise.workDir", before)


def add(spark, root, table, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def crawl(k, *prices, first=0):
    """Made-up listings of crawl ``k``, one per price."""
    return [(100 * k + first + n, f"Acer Swift {first + n}", price, TIMES[k], TIMES[k]) for n, price in enumerate(prices)]


def shown(versions):
    return sorted((tuple(r) for r in versions.select(*SHOWN).collect()), key=str)


def replayed_anew(spark, root, tmp_path, name, crawls=None):
    store = catalog.CatalogStore(spark, str(tmp_path / name))
    catalog.replay_history(spark, spark.read.parquet(f"{root}/products_raw.parquet"), store, crawls=crawls)
    return shown(store.versions())


def test_an_added_crawl_is_one_run_and_a_late_row_replays_from_its_crawl(spark, root, tmp_path):
    add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(0, 5, 6, 7))
    add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(1, 5, 8))
    first = jobs.replayed_catalog(spark, root).committed()
    add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(2, 5, 8, 9))
    store = jobs.replayed_catalog(spark, root)
    second = store.committed()
    assert second[:2] == first and len(second) == 3
    assert shown(store.versions()) == replayed_anew(spark, root, tmp_path, "two")
    assert jobs.replayed_catalog(spark, root).committed() == second

    add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(1, 4, first=7))  # lands late
    store = jobs.replayed_catalog(spark, root)
    third = store.committed()
    assert third[0] == first[0] and len(third) == 3 and third[1]["run_id"] > second[2]["run_id"]
    assert shown(store.versions()) == replayed_anew(spark, root, tmp_path, "three")
    titles = jobs.title_dictionary(spark, root)
    assert titles.count() == titles.distinct().count() == 4


def test_runs_write_their_changes_only(spark, tmp_path):
    raw = [row for k in range(4) for row in crawl(k, *[5] * 40, 9 + k)]
    store = catalog.CatalogStore(spark, str(tmp_path / "cat"))
    catalog.replay_history(spark, spark.createDataFrame(raw, schemas.RAW_OBSERVATIONS), store)
    sizes = [spark.read.parquet(r["changes"]).count() for r in store.committed()]
    assert sizes == [41, 1, 1, 1] and store.active().count() == 41
    before = shown(store.versions())
    store.save_open()
    assert shown(store.versions()) == before
    ids = store.changes().orderBy("run_id", "id").select("id").collect()
    assert [r.id for r in ids] == list(range(1, 45))


def test_stream_resumes_after_new_files_and_goes_back_for_late_rows(spark, root, tmp_path):
    def mark(number, k):
        add(spark, root, "snapshot_markers", schemas.SNAPSHOT_MARKERS, [(number, TIMES[k], TIMES[k], "complete")])

    def versions():
        return shown(jobs.stream_snapshots(spark, root).join(spark.range(1), F.lit(True)).drop("id"))

    for k in (0, 1):
        add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(k, 5, 6 + k))
        mark(k, k)
    assert versions() == replayed_anew(spark, root, tmp_path, "a")
    folder = jobs.work_dir(spark, "stream-snapshots", jobs.table_tag(spark, root, "products_raw", "snapshot_markers"))
    runs = catalog.CatalogStore(spark, f"{folder}/catalog").committed()
    add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(2, 5, 9))
    mark(2, 2)
    add(spark, root, "products_raw", schemas.RAW_OBSERVATIONS, crawl(1, 3, first=5))
    assert versions() == replayed_anew(spark, root, tmp_path, "b")
    again = catalog.CatalogStore(spark, f"{folder}/catalog").committed()
    assert again[0] == runs[0] and len(again) == 3
    assert spark.read.parquet(f"{folder}/landed/raw").count() == 7  # nothing landed twice


def test_repair_keeps_one_version_and_archives_the_rest(spark):
    at = dt.datetime(2025, 9, 1, 1)

    def version(raw_id, name, key="k", start=at):
        return (raw_id, key, name, *[None] * 9, 5, 0.0, start, start, None, 1)

    rows = [version(1, "a"), version(2, "a"), version(2, "b"), version(2, "b"), version(3, "c", start=None), version(7, "z", key="other")]
    kept, closed = catalog.repair_active(spark.createDataFrame(rows, schemas.VERSION), "2025-10-01T00:00:00Z")
    assert sorted((r.product_hash, r.raw_id, r.product_name) for r in kept.collect()) == [("k", 2, "b"), ("other", 7, "z")]
    assert sorted((r.raw_id, r.product_name, r.is_active) for r in closed.collect()) == [(1, "a", 0), (2, "a", 0), (3, "c", 0)]


def test_new_pages_leave_earlier_observations_as_they_were(spark, root):
    def page(number, *titles):
        rows = "".join(f"<tr><td>{t}</td><td>Rp 5.000</td></tr>" for t in ("head", *titles))
        return (number, f"http://shop.example/{number}", TIMES[0], 200, f"<table>{rows}</table>")

    def held():
        return {(r.page_id, r.row_pos): r.raw_id for r in jobs.observation_append(spark, root).collect()}

    add(spark, root, "listing_pages", schemas.LISTING_PAGES, [page(5, "a", "b"), page(9, "a")])
    first = held()
    add(spark, root, "listing_pages", schemas.LISTING_PAGES, [page(2, "c"), page(7, "a", "a")])
    second = held()
    assert len(first) == 3 and len(second) == 6 and first.items() <= second.items()
    assert [second[k] for k in sorted(second)] == sorted(set(second.values()))
    assert held() == second
