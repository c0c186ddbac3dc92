"""A list of listings kept by hand, checked against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.dedup import with_product_hash


def reconcile_listings(listings: DataFrame, active: DataFrame) -> DataFrame:
    """One row per product key and listed price, with the catalogue's price and how the two compare.

    ``state`` is 'unknown' for products that the catalogue lacks, 'unpriced' without a readable price in the list, and
    'same' or 'differs' otherwise.  ``n`` counts the list's rows; rows without a title are left out.
    """
    listed = with_product_hash(listings.where(~C.is_blank("product_name"))).groupBy(
        "product_hash", F.col("price_raw").alias("file_price")).agg(F.count(F.lit(1)).alias("n"))
    known = active.select("product_hash", F.col("price_raw").alias("catalog_price"), F.lit(True).alias("known"))
    state = (F.when(F.col("known").isNull(), "unknown").when(F.col("file_price") == 0, "unpriced")
             .when(F.col("file_price") == F.col("catalog_price"), "same").otherwise("differs"))
    return listed.join(known, "product_hash", "left").select("product_hash", "file_price", "n", "catalog_price", state.alias("state"))
