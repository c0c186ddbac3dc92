"""Page jobs against plain-Python versions computed over the same tables (no SQL can parse HTML)."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from shelfwise import jobs

# Python's str.isspace characters, as the jobs' whitespace class.
WS = re.compile(r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _pages(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "listing_pages.parquet"))


def _utc(ts) -> dt.datetime:
    t = pd.Timestamp(ts)
    return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_pydatetime()


def _price(text) -> int:
    """Surrounding whitespace ignored, read as a decimal number, cut toward zero; anything else 0."""
    if text is None:
        return 0
    try:
        return int(Decimal(text.strip()))
    except (InvalidOperation, ValueError):
        return 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_csv_listing_load(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    export = pd.read_parquet(os.path.join(root, "listing_export.parquet"))
    expected = [((None if n is None else str(n)), _price(p)) for n, p in zip(export["Product_Name"], export["Price"])]
    out = jobs.csv_listing_load(spark, root).collect()
    def key(row):
        return (row[0] is not None, row[0] or "", row[1])

    assert sorted(((r.product_name, r.price_raw) for r in out), key=key) == sorted(expected, key=key)
    assert len({r.raw_id for r in out}) == len(out)
    assert {r.scraped_at for r in out} == {dt.datetime(2025, 10, 25)}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_replace_and_archive(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    raw = pd.read_parquet(os.path.join(root, "products_raw.parquet"))
    raw = raw[raw["scraped_at"].notna()]
    raw = raw[raw["product_name"].map(lambda t: t is not None and WS.sub(" ", t).strip() != "")]
    loads = {}
    for t, i in zip(raw["scraped_at"], raw["raw_id"]):
        loads.setdefault(_utc(t), set()).add(int(i))
    crawls = sorted(loads)
    expected_current = {(i, crawls[-1]) for i in loads[crawls[-1]]}
    expected_archived = {(i, crawls[k], crawls[k + 1]) for k in range(len(crawls) - 1)
                         for i in loads[crawls[k]] - loads[crawls[k + 1]]}
    out = jobs.replace_and_archive(spark, root).collect()
    assert {(r.raw_id, r.valid_from) for r in out if r.is_active == 1} == expected_current
    assert {(r.raw_id, r.valid_from, r.valid_to) for r in out if r.is_active == 0} == expected_archived
    assert sum(1 for r in out if r.is_active == 1) == len(expected_current)
