"""Replace-and-archive runs keyed on the row id, with no price history.

Each crawl's load replaces the current table whole.  A row of one load whose
``raw_id`` is missing from the next load is archived, closed at the next
load's time; a row whose id is present again is simply overwritten.  Because
every load replaces the table, the whole sequence of runs is one join of each
load with the ids of the following load; no run-by-run loop is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.enrich import enrich_listings
from ..schemas import ATTRIBUTE_COLUMNS

CURRENT_COLUMNS = ["raw_id", "product_name", *ATTRIBUTE_COLUMNS, "price_raw", "price_in_millions",
                   "valid_from", "valid_to", "is_active"]


def crawled_rows(raw: DataFrame) -> DataFrame:
    """Rows that belong to a crawl and have a title."""
    return raw.where(F.col("scraped_at").isNotNull() & ~C.is_blank("product_name"))


def crawl_loads(raw: DataFrame) -> DataFrame:
    """One row per (crawl, raw_id) with a non-blank title; null prices become 0."""
    return crawled_rows(raw).dropDuplicates(["scraped_at", "raw_id"]).select(
        "scraped_at", "raw_id", "product_name", F.coalesce("price_raw", F.lit(0)).cast("bigint").alias("price_raw"))


def replace_and_archive(raw: DataFrame, enrich: Callable[[DataFrame], DataFrame] = enrich_listings) -> DataFrame:
    """The final current table (is_active 1) and every archived row (is_active 0), enriched.

    Which rows stay is told from ids and crawl times alone, so only these rows are enriched, and once.
    """
    rows = crawled_rows(raw)
    # One row per crawl: ordering this small list in one partition is cheap.
    crawls = rows.select("scraped_at").distinct()
    nxt = crawls.select("scraped_at", F.lead("scraped_at").over(Window.orderBy("scraped_at")).alias("next_load"))
    next_ids = rows.select(F.col("scraped_at").alias("next_load"), "raw_id")
    # The last load has no next one, so all of its rows stay.
    kept = crawl_loads(raw).join(F.broadcast(nxt), "scraped_at").join(next_ids, ["next_load", "raw_id"], "left_anti")
    return enrich(kept).select("*", C.price_in_millions("price_raw").alias("price_in_millions"), F.col("scraped_at").alias("valid_from"),
                               F.col("next_load").alias("valid_to"), F.col("next_load").isNull().cast("int").alias("is_active")).select(
        *CURRENT_COLUMNS)
