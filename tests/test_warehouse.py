"""Publications, and the jobs that load files and continue catalogues."""

from __future__ import annotations

import pytest

from shelfwise import jobs
from shelfwise.functions import columns as C
from shelfwise.plans import catalog, reconcile

from .compare import assert_same, duckdb_frame
from .conftest import data_dir


def test_reconciled_listings(spark):
    active = spark.createDataFrame([("Acer Swift 3", 5), ("HP 14s", 7)], "product_name string, price_raw long").withColumn(
        "product_hash", C.product_hash("product_name"))
    listed = [("acer  swift 3", 5), ("Acer Swift 3", 5), ("Acer Swift 3", 6), ("HP 14s", 0), ("Zyrex", 1), (" ", 4), (None, 4)]
    out = reconcile.reconcile_listings(spark.createDataFrame(listed, "product_name string, price_raw long"), active)
    assert sorted((r.file_price, r.n, r.catalog_price, r.state) for r in out.collect()) == [
        (0, 1, 7, "unpriced"), (1, 1, None, "unknown"), (5, 2, 5, "same"), (6, 1, 5, "differs")]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_listing_file_covers_every_titled_row(spark, table_set):
    root = data_dir(table_set)
    listings = jobs.csv_listing_load(spark, root).where(~C.is_blank("product_name"))
    expected = reconcile.reconcile_listings(listings, jobs.catalog_refresh(spark, root))
    assert sorted(map(str, jobs.listing_file_reconcile(spark, root).collect())) == sorted(map(str, expected.collect()))


def replayed(root, observations):
    """All versions by the replay's reference SQL over other observations."""
    body = catalog.CATALOG_HISTORY_REPLAY_SQL.replace("FROM products_raw", f"FROM ({observations})")
    return duckdb_frame(root, f"SELECT * EXCLUDE (raw_id) FROM ({body})")


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_production_run_continues_the_replay(spark, tmp_path, table_set):
    root = data_dir(table_set)
    crawls = str(tmp_path / "crawls.parquet")
    jobs.page_listing_ingest(spark, root).toPandas().to_parquet(crawls)
    expected = replayed(root, f"""SELECT raw_id, product_name, price_raw, scraped_at FROM products_raw UNION ALL
        SELECT raw_id, product_name, price_raw, CAST(scraped_at AS TIMESTAMPTZ) FROM '{crawls}' 
        WHERE CAST(scraped_at AS TIMESTAMPTZ) > (SELECT max(scraped_at) FROM products_raw)""")
    assert_same(jobs.catalog_update_run(spark, root), expected)
    assert_same(jobs.catalog_update_run(spark, root), expected)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_withdrawn_crawl_leaves_no_trace(spark, table_set):
    root = data_dir(table_set)
    expected = replayed(root, f"SELECT * FROM products_raw WHERE scraped_at IS DISTINCT FROM TIMESTAMP '{jobs.INTERRUPTED_CRAWL[:19]}'")
    out = jobs.crawl_withdrawal(spark, root)
    assert_same(out.drop("repaired"), expected)
    before = {tuple(r) for r in jobs.catalog_history_replay(spark, root).select(*out.drop("repaired", "is_active").columns).collect()}
    assert all(r.repaired == ((r.product_hash, r.valid_from, r.valid_to, r.product_name, r.price_raw) not in before) for r in out.collect())
    assert out.where("repaired").count() > 0
    assert jobs.crawl_withdrawal(spark, root).count() == out.count()
