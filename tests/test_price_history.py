"""Price movements over small catalogues made up for the tests, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from shelfwise.plans import prices

DAYS = [dt.datetime(2025, 9, 1) + dt.timedelta(days=6 * k) for k in range(8)]
VERSIONS = "product_hash string, product_name string, price_raw long, price_in_millions double, valid_from timestamp, valid_to timestamp"


def versions(spark, *rows):
    """Rows of key, title, price in millions, and the numbers of the crawls that open and close the version."""
    return spark.createDataFrame([(k, name, int(p * 1e6), float(p), DAYS[a], None if b is None else DAYS[b])
                                  for k, name, p, a, b in rows], VERSIONS)


def test_price_drops_need_more_than_the_share_and_both_crawls(spark):
    table = versions(spark, ("a", "A", 10, 0, 1), ("a", "A2", 9, 1, None), ("b", "B", 10, 0, 1), ("b", "B", 9.5, 1, None),
                     ("c", "C", 10, 0, 1), ("d", "D", 10, 0, 1), ("d", "D", 0, 1, None), ("e", "E", 5, 1, None))
    found = [tuple(r) for r in prices.price_drop_watch(table, DAYS[0], DAYS[1]).collect()]
    assert found == [("a", "A2", 10_000_000, 9_000_000, 0.1)]


def test_a_cut_that_undoes_a_recent_rise_is_not_genuine(spark):
    table = versions(spark, ("a", "A", 10, 0, 1), ("a", "A", 12, 1, 2), ("a", "A", 10, 2, 3), ("a", "A", 8, 3, None),
                     # The first price ended exactly 30 days before the cut, so it no longer counts.
                     ("b", "B", 5, 0, 1), ("b", "B", 9, 1, 6), ("b", "B", 6, 6, None),
                     # This one was still in force when the 30 days began.
                     ("c", "C", 5, 0, 2), ("c", "C", 9, 2, 6), ("c", "C", 6, 6, None))
    found = {(r.product_hash, r.new_price_raw): (r.lowest_before, r.genuine) for r in prices.discount_audit(table).collect()}
    assert found == {("a", 10_000_000): (10_000_000, False), ("a", 8_000_000): (10_000_000, True),
                     ("b", 6_000_000): (9_000_000, True), ("c", 6_000_000): (5_000_000, False)}


def test_volatility_counts_steps_between_neighbouring_crawls(spark):
    table = versions(spark, ("a", "A", 4, 0, 2), ("a", "A", 5, 2, None), ("b", "B", 4, 0, 1), ("b", "B", 2, 1, 2),
                     ("c", "C", 4, 0, 1), ("c", "C", 8, 2, None), ("d", "D", 60, 0, None))
    found = [tuple(r)[2:] for r in prices.price_tier_volatility(table, DAYS[:4]).collect()]
    assert len(found) == 10
    assert found[0] == (3, 2, 2 / 3, 0.375)  # a stays, then rises by a quarter; b halves; c was away for a crawl
    assert found[1] == (2, 0, 0.0, None)
    assert found[2:] == [(0, 0, None, None)] * 8


def test_retitled_products_follow_the_key_that_vanished_last(spark):
    table = versions(spark, ("a1", "Acer Swift 3", 5, 0, 1), ("a2", "Acer  Swift-3", 6, 0, 2), ("a3", "Acer Swift - 3", 7, 2, None),
                     ("b1", "HP 14s", 5, 0, 1), ("b1", "HP 14s", 5, 2, None), ("b2", "HP-14s", 5, 2, None),
                     ("c1", "Dell 15", 5, 0, 1), ("c0", "Dell-15", 4, 0, 1), ("c2", "Dell (15)", 3, 1, None), ("d", "???", 5, 0, 1), ("e", "!!", 5, 1, None))
    found = {(r.product_hash, r.old_product_hash, r.old_price_raw, r.new_price_raw) for r in prices.retitled_products(table).collect()}
    assert found == {("a3", "a2", 6_000_000, 7_000_000), ("c2", "c0", 4_000_000, 3_000_000)}


def test_retitled_products_ignore_all_but_ascii_letters_and_digits(spark):
    table = versions(spark, ("a1", "Acer Swift 3", 5, 0, 1), ("a2", "{ACER}\u2013`Swift`\U0001f4bb\u00e9\x7f\t~3@", 6, 1, None), ("a3", "Acer Swift 4", 6, 1, None))
    assert [(r.product_hash, r.old_product_hash) for r in prices.retitled_products(table).collect()] == [("a2", "a1")]
