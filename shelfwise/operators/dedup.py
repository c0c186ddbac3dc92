"""De-duplication, keying and id assignment.

"First" and "latest" choices are written as ``min(struct(order..., payload...))``
aggregates rather than ``row_number`` windows.  An aggregate is combined
map-side before the shuffle, so a key holding a third of all rows (a pinned
sponsored listing, say) costs one partial row per task instead of one huge sort
in a single task.  Every choice has a total order, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .running import running_total


def _pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` tuple, with ``payload`` columns."""
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, *[F.col(p) for p in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def conform_schema(df: DataFrame, run_at: Column, aliases: dict[str, str] | None = None) -> DataFrame:
    """Bring a raw source to the four columns a catalogue run needs.

    Column names are matched ignoring case; ``id`` is taken as ``raw_id`` when
    there is no ``raw_id``.  A missing ``scraped_at`` becomes ``run_at``.  The
    job fails when the name or price column is missing.
    """
    aliases = {"id": "raw_id", **(aliases or {})}
    lower = {c.lower(): c for c in df.columns}
    renamed = {}
    for source, target in aliases.items():
        if source.lower() in lower and target not in lower:
            renamed[lower[source.lower()]] = target
    for name in ("raw_id", "product_name", "price_raw", "scraped_at"):
        if name in lower and lower[name] != name:
            renamed[lower[name]] = name
    out = df.withColumnsRenamed(renamed) if renamed else df
    missing = [c for c in ("product_name", "price_raw") if c not in out.columns]
    if missing:
        raise ValueError(f"raw source must include columns {missing}")
    if "scraped_at" not in out.columns:
        out = out.withColumn("scraped_at", run_at)
    if "raw_id" not in out.columns:
        out = out.withColumn("raw_id", F.lit(None).cast("bigint"))
    return out.select("raw_id", "product_name", "price_raw", "scraped_at")


def coerce_types(df: DataFrame, run_at: Column) -> DataFrame:
    """Bad or missing time gives ``run_at``; bad or missing price gives 0 (fraction cut off).

    Columns that hold whole numbers or timestamps already aren't written out as text and read again.
    """
    held = dict(df.dtypes)
    price = F.coalesce("price_raw", F.lit(0)).cast("bigint") if held["price_raw"] in ("int", "bigint") else C.coerce_price("price_raw")
    time = F.coalesce("scraped_at", run_at) if held["scraped_at"] == "timestamp" else C.coerce_time("scraped_at", run_at)
    return df.select(F.col("raw_id").cast("bigint").alias("raw_id"), F.col("product_name").cast("string").alias("product_name"),
                     price.alias("price_raw"), time.alias("scraped_at"))


def with_product_hash(df: DataFrame, title: str = "product_name") -> DataFrame:
    return df.withColumn("product_hash", C.product_hash(title))


def keyed_groups(rows: DataFrame, group: Sequence[str], order: Sequence[Column],
                 payload: Sequence[str], stands_for: Column | None = None) -> DataFrame:
    """One row per ``group`` and product key: the first non-blank row by ``order``, and the key's row count.

    ``stands_for`` says how many input rows a row counts for (default: one).

    Every input row is counted in ``key_rows``, blank titles included (they share
    the empty-title key), so one pass yields both the snapshot and the run's
    input counters.  ``blank`` marks a group whose titles are all blank; such a
    group gives no listing.
    """
    keyed = with_product_hash(rows).withColumn("_blank", C.is_blank("product_name"))
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(F.col("_blank").alias("blank"), *ordered, *[F.col(p) for p in payload])).alias("_best")
    # Grouped by the key's bytes, half as long as its hex digits.
    agg = keyed.groupBy(*group, F.unhex("product_hash").alias("_key")).agg(
        best, (F.count(F.lit(1)) if stands_for is None else F.sum(stands_for)).alias("key_rows"))
    return agg.select(*group, F.lower(F.hex("_key")).alias("product_hash"), *[F.col(f"_best.{p}").alias(p) for p in payload],
                      F.col("_best.blank").alias("blank"), "key_rows")


def latest_keyed(raw: DataFrame, run_at: Column) -> DataFrame:
    """:func:`keyed_groups` of the newest row per key (latest scraped_at, then smallest raw_id).

    A title comes back in crawl after crawl, and its key is dear to work out, so each title's newest row is found first.
    """
    rows = coerce_types(conform_schema(raw, run_at), run_at)
    newest_first = F.lit(0) - F.unix_micros("scraped_at")
    newest = F.min(F.struct(newest_first.alias("age"), "raw_id", "price_raw", "scraped_at")).alias("newest")
    titles = rows.groupBy("product_name").agg(newest, F.count(F.lit(1)).alias("title_rows")).select("product_name", "newest.*", "title_rows")
    picked = keyed_groups(titles, [], [F.col("age"), F.col("raw_id")],
                          ["raw_id", "product_name", "price_raw", "scraped_at"], F.col("title_rows"))
    return picked.withColumn("price_in_millions", C.price_in_millions("price_raw"))


def latest_per_key(raw: DataFrame, run_at: Column) -> DataFrame:
    """Newest observation per product key, with the key and the price in millions.

    Null ``scraped_at`` becomes ``run_at`` and null price 0; titles that are blank
    after whitespace collapse are dropped.  Ties on time go to the smallest raw_id.
    """
    return latest_keyed(raw, run_at).where(~F.col("blank")).select(
        "product_hash", "raw_id", "product_name", "price_raw", "price_in_millions", "scraped_at")


def crawl_keyed(raw: DataFrame) -> DataFrame:
    """:func:`keyed_groups` per crawl: each crawl's first row (smallest raw_id) per key, null prices as 0."""
    rows = raw.where(F.col("scraped_at").isNotNull()).select(
        "raw_id", "product_name", F.coalesce("price_raw", F.lit(0)).cast("bigint").alias("price_raw"), "scraped_at")
    return keyed_groups(rows, ["scraped_at"], [F.col("raw_id")], ["raw_id", "product_name", "price_raw"]).withColumn(
        "price_in_millions", C.price_in_millions("price_raw"))


def crawl_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (crawl, product key): the crawl's row with the smallest raw_id.

    Rows without a crawl time and blank titles are left out; null prices become 0.
    All crawls are keyed in one pass over the raw table.
    """
    return crawl_keyed(raw).where(~F.col("blank")).drop("blank", "key_rows")


def dedup_first_seen(listings: DataFrame, group: Sequence[str], order: Sequence[str],
                     payload: Sequence[str]) -> DataFrame:
    """First listing per ``group`` and normalised title, in ``order``; later repeats are dropped."""
    keyed = listings.withColumn("_dedupe_key", C.dedupe_key("product_name"))
    return _pick_first(keyed, [*group, "_dedupe_key"], [F.col(o) for o in order],
                       [*order, *[p for p in payload if p not in order]]).drop("_dedupe_key")


def dedup_name_brand(view: DataFrame, payload: Sequence[str]) -> DataFrame:
    """One row per exact (product_name, brand) pair: the one with the smallest product_hash."""
    rest = [p for p in payload if p not in ("product_name", "brand", "product_hash")]
    return _pick_first(view, ["product_name", "brand"], [F.col("product_hash")], ["product_hash", *rest])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop whole-row duplicates; nulls compare equal."""
    return df.distinct()


def number_rows(df: DataFrame, bucket: str, order: Sequence[str], group: Sequence[str] = (), id_col: str = "id",
                start: int = 1) -> DataFrame:
    """Dense increasing ids per ``group``, by ``bucket`` and then ``order``, without one task holding a whole group.

    ``bucket`` is a column of the data that cuts a group into parts for one task each; with ``order`` it must order a
    group's rows fully.
    """
    counted = running_total(df.withColumn("one_row", F.lit(1)), list(group), bucket, list(order), "one_row", "rows_before")
    return counted.withColumn(id_col, (F.col("rows_before") + start).cast("bigint")).drop("one_row", "rows_before")
