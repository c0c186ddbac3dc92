"""Streaming crawl ingest: parse pages as they land, keep one de-duplicated snapshot per crawl.

Each micro-batch parses its pages once and lands the parsed rows (one folder
per batch id, so a retried batch replaces its own output).  The crawls the
batch touched (UTC fetch dates) are then rebuilt from everything landed for
those dates and written with dynamic partition overwrite, which replaces just
those crawls.  A crawl's snapshot depends on all of its pages, so rebuilding it
from the landed rows makes the result independent of arrival order and
batching; the stream checkpoint makes a restart resume without re-landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..operators.dedup import dedup_first_seen
from ..session import path_exists, stream_source_path
from ..sources.pages import listings_from_cells, number_listings, parse_pages, read_crawl_snapshots, write_crawl_snapshots

LANDED_SCHEMA = ("page_id bigint, fetched_at timestamp, has_table boolean, row_pos int, "
                 "name_text string, price_text string, day date")


def land_pages(batch: DataFrame, target: str) -> None:
    """Parse a batch of pages and write the parsed rows with each page's fetch time."""
    parsed = parse_pages(batch).join(batch.select("page_id", "fetched_at"), "page_id")
    # Partitioned by UTC day so rebuilding a crawl reads only that day's pages.
    parsed.select("page_id", "fetched_at", "has_table", "row_pos", "name_text", "price_text",
                  C.utc_date("fetched_at").alias("day")).write.mode("overwrite").partitionBy("day").parquet(target)


def snapshots_from_landed(landed: DataFrame) -> DataFrame:
    """Crawl snapshots from landed parsed rows (same rules as the batch crawl job)."""
    day = C.utc_date("fetched_at")
    pages = landed.select("page_id", "fetched_at").distinct()
    starts = pages.groupBy(day.alias("_day")).agg(F.date_trunc("second", F.min("fetched_at")).alias("scraped_at"))
    crawl = pages.select("page_id", day.alias("_day")).join(starts, "_day").select("page_id", "scraped_at")
    listings = listings_from_cells(landed.drop("fetched_at")).join(crawl, "page_id")
    return number_listings(dedup_first_seen(listings, ["scraped_at"], ["page_id", "row_pos"], ["product_name", "price_raw"]))


def run_page_stream(spark: SparkSession, pages_path: str, base: str, available_now: bool = True) -> DataFrame:
    """Ingest ``pages_path`` as a stream into per-crawl snapshots under ``base``; returns the snapshots."""
    base = base.rstrip("/")
    landed_root, snapshots = f"{base}/landed", f"{base}/snapshots"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_pages(batch, f"{landed_root}/batch={batch_id}")
        # One row per UTC date touched: a small list.
        days = [r["d"] for r in batch.select(C.utc_date("fetched_at").alias("d")).distinct().collect()]
        if not days:
            return
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_root)
        touched = landed.where(F.col("day").isin(days)).drop("day")
        write_crawl_snapshots(snapshots_from_landed(touched), snapshots)

    stream = spark.readStream.schema(schemas.LISTING_PAGES).parquet(stream_source_path(spark, pages_path))
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    if not path_exists(spark, snapshots):
        return spark.createDataFrame([], "scraped_at timestamp, raw_id bigint, product_name string, price_raw bigint")
    return read_crawl_snapshots(spark, snapshots)
