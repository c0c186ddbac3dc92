"""How prices move from crawl to crawl, read off the versions of a replayed catalogue.

A product has at most one version at a time and at most one new one per crawl, so its history stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.reports import BAND_COUNT, BAND_WIDTH, PRICE, band_labels
from ..operators.stats import ranked_quantiles
from .market import plausible_price

DAY = 86_400_000_000  # microseconds
# Runs of anything but lower-case ASCII letters and digits; ranges, as Java matches a negated class far slower.
NOT_CORE = r"[\x00-/:-`{-\x{10FFFF}]+"


def valid_at(at: Column) -> Column:
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def price_drop_watch(versions: DataFrame, from_crawl: datetime | str, to_crawl: datetime | str, min_share: float = 0.05) -> DataFrame:
    """Products whose price at ``to_crawl`` is lower than at ``from_crawl`` by more than ``min_share`` of it."""
    def at(crawl: datetime | str) -> Column:
        version = F.struct("valid_from", "price_raw", "product_name")
        return F.max(F.when(valid_at(F.lit(crawl).cast("timestamp")), version))

    both = plausible_price(versions).groupBy("product_hash").agg(at(from_crawl).alias("old"), at(to_crawl).alias("new"))
    share = (F.col("old.price_raw") - F.col("new.price_raw")) / F.col("old.price_raw")
    return both.select("product_hash", "new.product_name", F.col("old.price_raw").alias("old_price_raw"),
                       F.col("new.price_raw").alias("new_price_raw"), share.alias("drop_share")).where(F.col("drop_share") > min_share)


def discount_audit(versions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Every price cut, and whether it went below all prices of the ``lookback_days`` before it.

    A cut that only undoes a recent rise is not ``genuine``.
    """
    history = Window.partitionBy("product_hash").orderBy("opened")
    start = F.col("opened") - lookback_days * DAY
    standing = F.last(F.struct("valid_to", "price_raw")).over(history.rangeBetween(Window.unboundedPreceding, -lookback_days * DAY))
    rows = plausible_price(versions).withColumn("opened", F.unix_micros("valid_from")).select(
        "*", F.lag("price_raw").over(history).alias("old_price_raw"), standing.alias("standing"),
        F.min("price_raw").over(history.rangeBetween(-lookback_days * DAY, -1)).alias("lowest_opened"))
    still = F.col("standing.valid_to").isNull() | (F.unix_micros("standing.valid_to") > start)
    lowest = F.least("old_price_raw", "lowest_opened", F.when(still, F.col("standing.price_raw")))
    return rows.where("price_raw < old_price_raw").select(
        "product_hash", F.col("valid_from").alias("cut_at"), "product_name", "old_price_raw",
        F.col("price_raw").alias("new_price_raw"), lowest.alias("lowest_before"), (F.col("price_raw") < lowest).alias("genuine"))


def price_tier_volatility(versions: DataFrame, crawls: Sequence[datetime]) -> DataFrame:
    """How often and how far prices move from one crawl to the next, by the price band they start in.

    A version that lasts for several crawls counts as so many unchanged steps, and meets the next version in one more.
    """
    times = F.array(*[F.lit(t).cast("timestamp") for t in sorted(crawls)]).cast("array<timestamp>")
    first = F.size(F.filter(times, lambda t: t < F.col("valid_from")))
    last = F.size(F.filter(times, lambda t: F.col("valid_to").isNull() | (t < F.col("valid_to")))) - 1
    history = Window.partitionBy("product_hash").orderBy("valid_from")
    rows = plausible_price(versions).withColumns({"first": first, "last": last}).where(F.col("first") <= F.col("last"))
    rows = rows.select(PRICE, "price_raw", (F.col("last") - F.col("first")).alias("held"), "last",
                       F.lead(F.struct("first", "price_raw")).over(history).alias("next"))
    follows = F.coalesce(F.col("next.first") == F.col("last") + 1, F.lit(False))
    move = F.abs(F.col("next.price_raw") - F.col("price_raw")) / F.col("price_raw")
    rows = rows.where(F.col(PRICE) <= BAND_WIDTH * BAND_COUNT).select(
        F.least(F.floor(F.col(PRICE) / BAND_WIDTH) + 1, F.lit(BAND_COUNT)).cast("int").alias("band"),
        (F.col("held") + follows.cast("int")).alias("steps"), F.when(follows & (move > 0), move).alias("move"))
    counts = rows.groupBy("band").agg(F.sum("steps").alias("n"), F.count("move").alias("changed"))
    medians = ranked_quantiles(rows, ["band"], "move", [0.5], 0.001).select("band", F.col("q0").alias("median_move"))
    n, changed = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n", "changed"))
    return band_labels(versions.sparkSession).join(counts, "band", "left").join(medians, "band", "left").select(
        "band", "label", n.alias("n"), changed.alias("changed"), F.try_divide(changed, n).alias("changed_share"), "median_move").orderBy("band")


def retitled_products(versions: DataFrame) -> DataFrame:
    """New product keys with the vanished key they replace: the same letters and digits, spaced or punctuated otherwise.

    The key that vanished last before the new one appeared, and is still away then, is its predecessor.  Absences are
    first reduced to one key for each pair of times, so titles that share their letters never meet key by key.
    """
    rows = versions.withColumn("core", F.regexp_replace(F.lower("product_name"), NOT_CORE, "")).where("core != ''")
    following = F.lead("valid_from").over(Window.partitionBy("product_hash").orderBy("valid_from"))
    away = rows.withColumn("back_at", following).where("valid_to is not null and (back_at is null or back_at > valid_to)")
    away = away.groupBy("core", F.col("valid_to").alias("gone_at"), "back_at").agg(
        F.min(F.struct("product_hash", "product_name", "price_raw")).alias("old"))
    arrived = rows.groupBy("core", "product_hash").agg(
        F.min(F.struct("valid_from", "product_name", "price_raw")).alias("new")).withColumn("retitled_at", F.col("new.valid_from"))
    latest = F.min(F.struct((-F.unix_micros("gone_at")).alias("gone"), "old"))["old"]
    found = arrived.select("core", "retitled_at").distinct().join(away, "core").where(
        "gone_at <= retitled_at and (back_at is null or back_at > retitled_at)").groupBy("core", "retitled_at").agg(latest.alias("old"))
    return arrived.join(found, ["core", "retitled_at"]).select(
        "product_hash", F.col("old.product_hash").alias("old_product_hash"), "retitled_at", F.col("old.product_name").alias("old_name"),
        F.col("new.product_name").alias("new_name"), F.col("old.price_raw").alias("old_price_raw"), F.col("new.price_raw").alias("new_price_raw"))
