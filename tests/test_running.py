"""Running totals, ids and quantiles over many partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators.dedup import number_rows
from shelfwise.operators.stats import quantiles, ranked_quantiles
from shelfwise.plans import catalog


@pytest.fixture
def wide(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ids_are_dense_and_keep_every_row(wide):
    rows = wide.range(500_000).select((F.col("id") % 997).alias("page"), F.col("id").alias("row"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("title"))
    out = number_rows(rows, "page", ["row"]).orderBy("id").toPandas()
    assert out["id"].tolist() == list(range(1, 500_001))
    assert out[["page", "row"]].apply(tuple, axis=1).is_monotonic_increasing


def test_event_ids_never_repeat(wide):
    rows = wide.range(200_000).select(
        (F.col("id") % 2 + 1).alias("run_id"), F.sha2(F.col("id").cast("string"), 256).alias("product_hash"),
        F.lit("new").alias("change_type"), *[F.lit(None).cast("string").alias(c) for c in (
            "details_json", "changed_at", "old_name", "new_name", "old_price_raw", "new_price_raw")])
    events = catalog.number_events(rows)
    assert events.agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id")).first() == (200_000, 200_000, 1, 200_000)
    assert events.where("run_id = 1").agg(F.max("id")).first()[0] == 100_000


def test_quantiles_agree_with_numpy(spark):
    values = np.random.default_rng(5).integers(0, 400, 3000)
    rows = spark.createDataFrame([(int(v) % 2, float(v)) for v in values], "g int, v double")
    for found in (quantiles(rows, ["g"], "v", [0.25, 0.5, 0.8]), ranked_quantiles(rows, ["g"], "v", [0.25, 0.5, 0.8], 50)):
        for row in found.collect():
            own = values[values % 2 == row.g]
            assert row.n == len(own)
            assert np.allclose([row.q0, row.q1, row.q2], np.quantile(own, [0.25, 0.5, 0.8]))


def test_prices_are_cut_toward_zero(spark):
    row = spark.range(1).select(C.coerce_price(F.lit("12.9999999")), C.log_price(F.lit('{"price_raw": 14.9999999}'))).first()
    assert tuple(row) == (12, 14)
