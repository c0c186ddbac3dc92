"""Price alerts while a crawl is still landing: products offered for less than the catalogue has ever recorded.

Each micro-batch parses its pages and writes the alerts that it adds, in a folder named after the batch: a retried batch
replaces its own output, and the stream's checkpoint makes a restart go on with new pages only.  An offer that an earlier
batch already reported for the same day at the same or a lower price isn't reported again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..operators.dedup import with_product_hash
from ..plans.market import plausible_price
from ..session import path_exists, stream_source_path
from ..sources.pages import html_listings

# ``offer`` is ordered: the lowest price, then the first listing with it.
ALERTS = ("product_hash string, offer struct<price_raw: bigint, page_id: bigint, row_pos: int, product_name: string>, "
          "lowest_before bigint, crawl_date date, batch bigint")
ALERT_COLUMNS = ["crawl_date", "product_hash", "offer.product_name", "offer.price_raw", "lowest_before", "offer.page_id"]


def _plausible(rows: DataFrame) -> DataFrame:
    return plausible_price(rows.withColumn("price_in_millions", C.price_in_millions("price_raw")))


def lowest_prices(versions: DataFrame) -> DataFrame:
    """The lowest plausible price that any version of a product had."""
    return _plausible(versions.select("product_hash", "price_raw")).groupBy("product_hash").agg(
        F.min("price_raw").alias("lowest_before"))


def underpriced(pages: DataFrame, lowest: DataFrame) -> DataFrame:
    """Per UTC day and product the best offer of ``pages``, where it is below the product's lowest price."""
    days = pages.select("page_id", C.utc_date("fetched_at").alias("crawl_date"))
    listings = with_product_hash(_plausible(html_listings(pages)).join(days, "page_id"))
    offers = listings.groupBy("crawl_date", "product_hash").agg(
        F.min(F.struct("price_raw", "page_id", "row_pos", "product_name")).alias("offer"))
    return offers.join(lowest, "product_hash").where(F.col("offer.price_raw") < F.col("lowest_before"))


def run_price_alerts(spark: SparkSession, pages_path: str, lowest: DataFrame, base: str, available_now: bool = True) -> DataFrame:
    """Read ``pages_path`` as a stream and return the alerts under ``base``, one per day and product.

    ``lowest`` is what :func:`lowest_prices` gives; use another ``base`` when it changes.
    """
    target = f"{base.rstrip('/')}/alerts"

    def alerts() -> DataFrame:
        return spark.read.schema(ALERTS).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], ALERTS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        reported = alerts().where(F.col("batch") < batch_id).groupBy("crawl_date", "product_hash").agg(F.min("offer").alias("reported"))
        found = underpriced(batch, lowest).join(reported, ["crawl_date", "product_hash"], "left")
        # The same price on an earlier page only corrects which listing the alert names.
        new = found.where(F.col("reported").isNull() | (F.col("offer") < F.col("reported")))
        new.select("product_hash", "offer", "lowest_before", "crawl_date").write.mode("overwrite").partitionBy("crawl_date").parquet(
            f"{target}/batch={batch_id}")

    stream = spark.readStream.schema(schemas.LISTING_PAGES).parquet(stream_source_path(spark, pages_path))
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base.rstrip('/')}/checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    best = alerts().groupBy("crawl_date", "product_hash").agg(F.min("offer").alias("offer"), F.min("lowest_before").alias("lowest_before"))
    return best.select(*ALERT_COLUMNS)
