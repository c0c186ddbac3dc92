"""Reports on hand-made market views: band edges, pages, modes and approximations."""

from __future__ import annotations

import math

import pytest

from shelfwise import jobs
from shelfwise.operators import reports

VIEW = "product_hash string, product_name string, brand string, price_raw bigint, price_in_millions double"


def _view(spark, prices):
    rows = [(f"h{i:03d}", f"t{i}", "Asus" if i % 2 else "Acer", int(p * 1e6), float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, VIEW)


def test_histogram_band_edges(spark):
    got = {r.band: r.n for r in reports.price_histogram(_view(spark, [4.999, 5, 45, 50, 50.001])).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 2}


def test_modal_band_of_empty_histogram_is_band_one(spark):
    out = reports.modal_price_band(reports.price_histogram(_view(spark, [60.0]))).collect()
    assert [(r.band, r.n) for r in out] == [(1, 0)]


def test_auto_histogram_with_one_price(spark):
    out = reports.auto_histogram(_view(spark, [7.0, 7.0])).collect()
    assert len(out) == 20 and sum(r.n for r in out) == 2
    assert math.isclose(out[0].lower, 6.5) and math.isclose(out[-1].upper, 7.5)


def test_paginate_clamps(spark):
    view = _view(spark, [float(i) for i in range(1, 31)])
    page = reports.paginate(view, page=9, page_size=3).collect()
    assert [r.row_number for r in page] == list(range(1, 11))
    assert {(r.page, r.total_rows, r.total_pages) for r in page} == {(1, 30, 3)}


def test_every_page_is_a_slice_of_the_order(spark, monkeypatch):
    monkeypatch.setattr(reports, "SORTED_AT_ONCE", 8)
    rows = [(f"{k * 37 % 4096:03x}{k}", f"p{k}", "Acer", 900_000 if k % 3 else 850_000 + 7 * k, 0.9) for k in range(300)]
    view = spark.createDataFrame(rows, VIEW)
    order = [r[0] for r in sorted(rows, key=lambda r: (r[3], r[0]))]
    for page in (1, 2, 9, 17, 30):
        got = reports.paginate(view, page, 10).collect()
        assert [(r.row_number, r.product_hash) for r in got] == list(enumerate(order, 1))[10 * page - 10:10 * page]


def test_box_stats_interpolate(spark):
    out = reports.price_box_stats(_view(spark, [1.0, 2.0, 3.0, 4.0, 10.0, 10.0, 10.0, 10.0])).collect()
    acer = next(r for r in out if r.brand == "Acer")  # 1, 3, 10, 10
    assert math.isclose(acer.q1, 2.5) and math.isclose(acer.median, 6.5) and math.isclose(acer.q3, 10.0)


def test_suggest_rules_phrases(spark):
    rows = [("h1", "zyrex nova air one plus", "Zyrex", 1, 1.0, "Unknown", 1)]
    view = spark.createDataFrame(rows, VIEW + ", series string, raw_id bigint")
    got = [r.phrase for r in reports.suggest_rules(view).collect()]
    assert got == ["zyrex nova air", "nova air one", "air one plus", "zyrex nova", "nova air"]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_approx_quartiles_within_rank_error(spark, table_set):
    from .conftest import data_dir
    small = data_dir(table_set)
    view = jobs.market_view(spark, small)
    prices = {}
    for r in view.collect():
        prices.setdefault(r.brand, []).append(r.price_in_millions)
    for r in jobs.approx_price_quartiles(spark, small).collect():
        values = sorted(prices[r.brand])
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        assert r.q1 <= r.median <= r.q3
