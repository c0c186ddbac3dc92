"""Attribute reports against pandas computed from the same enriched market view."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from shelfwise import jobs
from shelfwise.operators.enrich import SENTINELS

TABLE_SETS = ["sf0.001", "odd"]


def _view(spark, root) -> pd.DataFrame:
    rows = jobs.enriched_view(spark, root).collect()
    return pd.DataFrame([r.asDict() for r in rows])


def _mode(values: pd.Series):
    counts = values.value_counts()
    top = counts.max()
    return min(v for v, n in counts.items() if n == top), int(top)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_kpis_and_selection(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    view = _view(spark, root)
    kpi = jobs.market_kpis(spark, root).collect()[0]
    assert kpi.n_products == len(view)
    assert math.isclose(kpi.mean_price_millions, view["price_in_millions"].mean())
    assert kpi.modal_brand == _mode(view["brand"])[0] and kpi.modal_ram == _mode(view["ram"])[0]
    sel = view[view["brand"].isin(["Asus", "Lenovo"]) & view["price_in_millions"].between(5, 15)]
    got = jobs.selection_summary(spark, root).collect()[0]
    assert got.n == len(sel)
    assert (got.modal_ram, got.modal_ram_n) == _mode(sel["ram"])
    assert (got.modal_storage, got.modal_storage_n) == _mode(sel["storage"])


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_counts_shares_and_crosstabs(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    view = _view(spark, root)
    got = {(r.attribute, r.value): r.n for r in jobs.value_counts(spark, root).collect()}
    expected = {}
    for col in ["ram", "storage", "brand", "processor_category", "display"]:
        for value, n in view[col].str.strip().value_counts().items():
            if col == "brand" or value != SENTINELS[col]:
                expected[(col, value)] = n
    assert got == expected
    share = {r.gpu_category: (r.n, r.percent) for r in jobs.category_share(spark, root).collect()}
    counts = view["gpu_category"].value_counts()
    assert share == {k: (v, round(100.0 * v / len(view), 1)) for k, v in counts.items()}
    cross = {(r.table, r.row_value, r.column_value): r.n for r in jobs.crosstab(spark, root).collect()}
    pairs = view.groupby(["processor_category", "gpu_category"]).size()
    assert {k[1:]: v for k, v in cross.items() if k[0] == "processor_category x gpu_category"} == pairs.to_dict()
    known = view[view["display"] != "Unknown"].groupby(["gpu_category", "display"]).size()
    assert {k[1:]: v for k, v in cross.items() if k[0] == "gpu_category x display"} == known.to_dict()
    top = jobs.top_combinations(spark, root).collect()
    ranked = sorted(((-n, f"{a} + {b}") for (a, b), n in pairs.items()))[:10]
    assert [(r.combination, r.n) for r in top] == [(c, -n) for n, c in ranked]


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_facets_series_and_unknowns(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    view = _view(spark, root)
    facets = {(r.attribute, r.value) for r in jobs.facet_values(spark, root).collect()}
    assert facets == {(c, v) for c in SENTINELS for v in view[c].dropna().unique()}
    series = {(r.brand, r.series) for r in jobs.series_by_brand(spark, root).collect()}
    assert series == set(zip(view["brand"], view["series"]))
    unknown = view[view["series"] == "Unknown"]
    by_brand = {r.brand: r.unknown_series for r in jobs.unknown_by_brand(spark, root).collect()}
    assert by_brand == unknown["brand"].value_counts().to_dict()
    examples = jobs.unknown_examples(spark, root).collect()
    for brand, group in unknown.sort_values(["raw_id", "product_hash"]).groupby("brand"):
        want = [t if len(t) <= 150 else t[:150] + "..." for t in group["product_name"].head(3)]
        assert [r.product_name for r in examples if r.brand == brand] == want
    unmatched = jobs.unmatched_rows(spark, root).collect()
    for col, sentinel in SENTINELS.items():
        assert sum(1 for r in unmatched if r.attribute == col) == int((view[col] == sentinel).sum())


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_pivot_and_trend(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    view = _view(spark, root)
    known = view[(view["processor_category"] != "Unknown Category") & (view["gpu_category"] != "Other GPU")]
    medians = known.groupby(["processor_category", "gpu_category"])["price_in_millions"].median()
    pivot = jobs.median_price_pivot(spark, root).collect()
    for row in pivot:
        for gpu, value in row.asDict().items():
            if gpu == "processor_category":
                continue
            expected = medians.get((row.processor_category, gpu))
            assert (value is None and expected is None) or math.isclose(value, expected)
    points = view.assign(ram_gb=view["ram"].str.extract(r"^(\d+)\s*GB$")[0].astype(float)).dropna(subset=["ram_gb"])
    slope, intercept = np.polyfit(points["ram_gb"], points["price_in_millions"], 1)
    trend = jobs.price_ram_trend(spark, root).collect()
    assert len(trend) == len(points)
    assert math.isclose(trend[0].slope, slope, rel_tol=1e-6) and math.isclose(trend[0].intercept, intercept,
                                                                               rel_tol=1e-6)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_null_profile(spark, table_set):
    from .conftest import data_dir
    root = data_dir(table_set)
    raw = pd.read_parquet(os.path.join(root, "products_raw.parquet"))
    got = {r.column_name: (r.data_type, r.null_count, r.non_null_count)
           for r in jobs.null_profile(spark, root).collect()}
    kinds = {"raw_id": "bigint", "product_name": "string", "price_raw": "bigint", "scraped_at": "timestamp",
             "ingested_at": "timestamp"}
    assert got == {c: (kinds[c], int(raw[c].isna().sum()), int(raw[c].notna().sum())) for c in raw.columns}


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_suggest_rules(spark, table_set):
    import re

    from .conftest import data_dir
    root = data_dir(table_set)
    view = _view(spark, root)
    unknown = view[view["series"] == "Unknown"].sort_values(["raw_id", "product_hash"])
    expected = {}
    for brand, group in unknown.groupby("brand"):
        counts, first = {}, {}
        for row_no, title in enumerate(group["product_name"]):
            text = re.sub(r"[^a-z0-9\-]", " ", title.lower())
            text = re.sub(r" +", " ", text).strip()
            words = text.split(" ")
            found = [(kind, i, " ".join(words[i:i + n])) for kind, n in enumerate((3, 2)) for i in range(len(words) - n + 1)
                     if re.fullmatch("[a-z]+", words[i])]
            for kind, pos, phrase in found:
                counts[phrase] = counts.get(phrase, 0) + 1
                first.setdefault(phrase, (row_no, kind, pos))
        ranked = sorted(counts, key=lambda p: (-counts[p], first[p]))[:5]
        expected[brand] = [(p, counts[p]) for p in ranked]
    got = {}
    for r in jobs.suggest_rules(spark, root).collect():
        got.setdefault(r.brand, []).append((r.rank, r.phrase, r.n))
    assert {b: [(p, n) for _, p, n in sorted(v)] for b, v in got.items()} == expected
