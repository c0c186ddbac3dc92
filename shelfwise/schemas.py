"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_OBSERVATIONS = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price_raw", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The four columns every catalogue run needs from a raw source.
RAW_CORE_COLUMNS = ["raw_id", "product_name", "price_raw", "scraped_at"]

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

PRICE_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("product_hash", T.StringType()),
    T.StructField("price_raw", T.LongType()),
    T.StructField("corrected_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

CHANGES_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("product_hash", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("details_json", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

ETL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("input_db", T.StringType()),
    T.StructField("rows_input", T.LongType()),
    T.StructField("stats_json", T.StringType()),
])

SNAPSHOT_MARKERS = T.StructType([
    T.StructField("marker_id", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("marked_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

# The nine attributes derived from a listing title, in the order they are added.
ATTRIBUTE_COLUMNS = [
    "brand", "series", "processor_detail", "processor_category",
    "gpu", "gpu_category", "ram", "storage", "display",
]

# A catalogue version: one validity interval of one product key.
VERSION_COLUMNS = [
    "raw_id", "product_hash", "product_name", *ATTRIBUTE_COLUMNS,
    "price_raw", "price_in_millions", "processed_at", "valid_from", "valid_to", "is_active",
]

VERSION = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("product_hash", T.StringType()),
    T.StructField("product_name", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in ATTRIBUTE_COLUMNS],
    T.StructField("price_raw", T.LongType()),
    T.StructField("price_in_millions", T.DoubleType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_active", T.IntegerType()),
])

# Change events written by catalogue runs.  Besides the payload the old and new
# title and price are kept as columns so feeds need no JSON parsing.
CHANGE_EVENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("product_hash", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("details_json", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("old_name", T.StringType()),
    T.StructField("new_name", T.StringType()),
    T.StructField("old_price_raw", T.LongType()),
    T.StructField("new_price_raw", T.LongType()),
])

CHANGE_TYPES = ["new", "price_update", "attribute_update", "discontinued"]

# Counter names of a run, in ledger order.
RUN_COUNTERS = [
    "new_products", "price_updates", "attribute_updates", "discontinued", "unchanged", "duplicates_in_raw",
]
