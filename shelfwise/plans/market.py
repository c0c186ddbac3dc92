"""The market view every report reads.

Open catalogue versions with a plausible price, one row per exact
(title, brand) pair.  The view is lazy; callers that run several reports over
it read it from a committed catalogue table, so the enrichment is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.dedup import dedup_name_brand
from ..rules.brand import brand_sql

# Prices are plausible strictly between 0 and 150 million rupiah.
PRICE_FLOOR_MILLIONS = 0.0
PRICE_CEILING_MILLIONS = 150.0


def active_rows(versions: DataFrame) -> DataFrame:
    """Open versions: is_active = 1 or no end of validity."""
    return versions.where((F.col("is_active") == 1) | F.col("valid_to").isNull())


def plausible_price(df: DataFrame, low: float = PRICE_FLOOR_MILLIONS, high: float = PRICE_CEILING_MILLIONS) -> DataFrame:
    """Keep low < price_in_millions < high (both strict); null prices fall out."""
    p = F.col("price_in_millions")
    return df.where(p.isNotNull() & (p > low) & (p < high))


# Columns the view itself needs; others are carried only when asked for.
VIEW_KEYS = ["product_hash", "product_name", "brand", "price_raw", "price_in_millions"]


def market_view(versions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Active rows, plausible price, one per exact (product_name, brand): the smallest key wins.

    ``columns`` limits the carried columns (all by default), so the scan reads
    only what the caller uses.
    """
    rows = plausible_price(active_rows(versions))
    keep = rows.columns if columns is None else [*VIEW_KEYS, *[c for c in columns if c not in VIEW_KEYS]]
    return dedup_name_brand(rows.select(*keep), keep)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql(fragment: str, c: str) -> str:
    return fragment.replace("{c}", c)


# Newest observation per key at the default run time (2025-10-31T00:00:00Z).
LATEST_PER_KEY_SQL = f"""
SELECT product_hash, raw_id, product_name, price_raw,
       {_sql(C.SQL_PRICE_IN_MILLIONS, 'price_raw')} AS price_in_millions, scraped_at
FROM (
  SELECT raw_id, product_name, coalesce(price_raw, 0) AS price_raw,
         coalesce(scraped_at, TIMESTAMP '2025-10-31 00:00:00') AS scraped_at,
         {_sql(C.SQL_PRODUCT_HASH, 'product_name')} AS product_hash
  FROM products_raw
  WHERE NOT {_sql(C.SQL_IS_BLANK, 'product_name')}
)
QUALIFY row_number() OVER (PARTITION BY product_hash ORDER BY scraped_at DESC, raw_id) = 1
"""

MARKET_VIEW_SQL = f"""
SELECT product_hash, product_name, brand, price_raw, price_in_millions
FROM (
  SELECT *, {brand_sql('product_name')} AS brand FROM ({LATEST_PER_KEY_SQL})
)
WHERE price_in_millions > 0 AND price_in_millions < 150
QUALIFY row_number() OVER (PARTITION BY product_name, brand ORDER BY product_hash) = 1
"""

# Open versions of a refresh from an empty catalogue are the newest rows per key.
LOOKUP_PRODUCT_SQL = f"""
SELECT product_hash, product_name, {brand_sql('product_name')} AS brand, price_raw,
       TIMESTAMPTZ '2025-10-31 00:00:00+00' AS valid_from
FROM ({LATEST_PER_KEY_SQL})
WHERE product_hash IN (SELECT product_hash FROM price_corrections)
"""

CORRECT_PRICES_SQL = f"""
WITH best AS (
  SELECT product_hash, arg_max(price_raw, (corrected_at, correction_id)) AS fixed
  FROM price_corrections WHERE price_raw IS NOT NULL GROUP BY product_hash)
SELECT l.product_hash, l.product_name, coalesce(b.fixed, l.price_raw) AS price_raw,
       CASE WHEN b.fixed IS NULL THEN l.price_in_millions
            ELSE {_sql(C.SQL_PRICE_IN_MILLIONS, 'b.fixed')} END AS price_in_millions,
       b.fixed IS NOT NULL AS corrected
FROM ({LATEST_PER_KEY_SQL}) l LEFT JOIN best b USING (product_hash)
"""
