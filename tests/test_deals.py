"""Deals and lifetimes over small catalogues made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from shelfwise.plans import deals

VIEW = "product_hash string, product_name string, brand string, price_raw long, processor_category string, gpu_category string, ram string, storage string"


def market(spark, rows):
    return spark.createDataFrame([(k, k, "Acer", p, cpu, gpu, ram, drive) for k, p, cpu, gpu, ram, drive in rows], VIEW)


def test_cheaper_equivalents_agree_with_comparing_all_pairs(spark):
    sizes, drives = {"8GB": 8, "16GB": 16, "Unknown RAM": None}, {"512GB": 512, "1TB": 1024, "Unknown Storage": None}
    kinds = itertools.product(["Intel Core i5", "Unknown Category"], ["Integrated", "Other GPU"], sizes, drives, range(3))
    rows = [(f"k{i:03}", 1_000_000 * (1 + i * 7 % 11), *kind[:4]) for i, kind in enumerate(kinds)]
    found = {r.product_hash: (r.alternative_price, r.alternative_hash) for r in deals.cheaper_equivalents(market(spark, rows)).collect()}

    def best(row):
        _, price, cpu, gpu, ram, drive = row
        if cpu == "Unknown Category" or gpu == "Other GPU" or not sizes[ram] or not drives[drive]:
            return None, None
        return min([(p, k) for k, p, c, g, r, d in rows if (c, g) == (cpu, gpu) and (sizes[r] or 0) >= sizes[ram]
                    and (drives[d] or 0) >= drives[drive] and p < price], default=(None, None))

    assert found == {row[0]: best(row) for row in rows}
    assert any(price for price, _ in found.values())


def test_the_ranking_puts_the_underpriced_laptop_first(spark):
    rows = [(f"k{i:02}", 500_000 * size * (2 if cpu == "i7" else 1), cpu, "Integrated", f"{size}GB", "512GB")
            for i, (cpu, size, _) in enumerate(itertools.product(["i5", "i7"], [8, 16, 32], range(5)))]
    rows += [("deal", 4_000_000, "i7", "Integrated", "16GB", "512GB"), ("bag", 100_000, "Unknown Category", "Other GPU", "Unknown RAM", "Unknown Storage")]
    found = deals.price_performance_ranking(market(spark, rows)).orderBy("place").collect()
    assert [r.place for r in found] == list(range(1, 32))
    assert found[0].product_hash == "deal" and found[0].saving_share > 0.4
    assert "bag" not in {r.product_hash for r in found}
    assert deals.price_performance_ranking(market(spark, rows[-1:])).count() == 0
