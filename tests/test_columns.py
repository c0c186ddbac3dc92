"""Keys, prices and payload parsing."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from shelfwise.functions import columns as C


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_product_hash_normalisation(spark):
    a, b, c = _one(spark, ["Acer Swift 3", " ACER swift 3!", "Acer - Swift 3"], C.product_hash)
    assert a == b and a != c
    assert _one(spark, [None], C.product_hash) == _one(spark, [""], C.product_hash)


def test_normalised_title_keeps_letters_digits_and_single_spaces(spark):
    text = "".join(map(chr, [*range(32, 0x250), 0x2019, 0x3042, 0xFFFD, 0x1F4BB]))
    kept = re.sub(r"[^0-9a-z ]", "", re.sub(r"[\x85\xa0 ]+", " ", text.lower())).strip(" ")
    assert _one(spark, [text], C.normalized_title) == [kept]


def test_keys_cost_little_more_than_cleaning_a_title(spark):
    title = F.concat(F.lit("Acer Swift 3 (Core i5-1235U, 8GB/512GB) - " * 8), F.col("id").cast("string"))
    titles = spark.range(0, 60_000, numPartitions=4).select(title.alias("v"))

    def seconds(expr):
        took = []
        for _ in range(4):
            start = time.perf_counter()
            titles.select(expr("v")).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(C.normalized_title) < 4 * seconds(C.clean_text)


def test_coerce_price(spark):
    values = ["12.7", "abc", None, " 9499000 ", "9499000.0", "9.5", "Rp 9.499.000", "-", ""]
    assert _one(spark, values, C.coerce_price) == [12, 0, 0, 9499000, 9499000, 9, 0, 0, 0]


def test_price_in_millions_rounds_half_to_even(spark):
    assert _one(spark, [1234500, 1235500, 149999000], C.price_in_millions, "bigint") == [1.234, 1.236, 149.999]


def test_log_price(spark):
    payloads = ['{"price_raw": {"old": 14, "new": 15}}', '{"price_raw": 15}', '{"price_raw": "Rp 15.000"}', "junk",
                "{'price_raw': 15}", None, '{"price_raw": 14900000.0}', '{"price_raw": null}', "{}"]
    assert _one(spark, payloads, C.log_price) == [14, 15, 15000, 0, 0, 0, 14900000, 0, 0]


def test_parse_price_keeps_every_digit(spark):
    assert _one(spark, ["Rp 9.499,50", "Hubungi Penjual", "Rp 0"], C.parse_price) == [949950, None, 0]


def test_utc_helpers_ignore_the_session_time_zone(spark):
    import datetime as dt
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        t = F.to_timestamp(F.lit("2025-10-31T23:30:00Z"))
        row = spark.range(1).select(C.utc_date(t).alias("d"), C.format_iso(t).alias("iso")).collect()[0]
        assert row.d == dt.date(2025, 10, 31) and row.iso == "2025-10-31T23:30:00+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
