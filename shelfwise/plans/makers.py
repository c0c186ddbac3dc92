"""Makers of laptops whose titles don't name one, learned from the wording of titles that do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules.brand import BRANDS, OTHER

# A word points to a maker when most titles with it are that maker's, at this many times the maker's usual odds.
MIN_LIFT = 3.0


def wording(title: Column, brands: Sequence[str] = BRANDS) -> Column:
    """The distinct words of a title without brand names, in order of text; case doesn't matter."""
    words = F.split(F.lower(F.upper(title)), r"(?U)\W+")
    return F.array_sort(F.array_except(words, F.array(*[F.lit(b.lower()) for b in {"", *brands}])))


def _odds(part: Column, whole: Column) -> Column:
    return (part + 0.5) / (whole - part + 0.5)


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, n: total + n)


def brand_inference(view: DataFrame, brands: Sequence[str] = BRANDS, min_lift: float = MIN_LIFT) -> DataFrame:
    """Every product of the market view with the maker that the rest of its title points to, else 'Other'.

    Each word that points to a maker votes for it, with the logarithm of the odds.  Titles of the same wording count
    once, and none of them is evidence for its own guess.  A title that is empty but for brand names gives 'Other'.
    """
    titles = view.select("product_hash", "product_name", "brand", wording(F.col("product_name"), brands).alias("wording"))
    makers = F.array(*[F.max((F.col("brand") == b).cast("tinyint")) for b in brands])
    # A short key stands for the wording: it is carried along with every word of it.
    titles = titles.withColumn("wording_key", F.unhex(F.md5(F.array_join("wording", " "))))
    wordings = titles.groupBy("wording_key").agg(F.any_value("wording").alias("wording"), makers.alias("own"))
    counts = F.array(*[F.sum(F.col("own")[i]) for i in range(len(brands))])
    used = wordings.select("wording_key", "own", F.explode("wording").alias("word"))
    # A word of one wording only is no evidence for any other.
    known = used.groupBy("word").agg(counts.alias("held"), F.count(F.lit(1)).alias("wordings")).where("wordings > 1").drop("wordings")
    usual = wordings.agg(counts.alias("held")).scalar()

    others = used.join(known, "word").withColumn("usual", usual).select(
        "wording_key", *[F.zip_with(c, "own", lambda n, own: n - own).alias(c) for c in ("held", "usual")])
    most = others.withColumn("maker", F.array_position("held", F.array_max("held")).cast("int"))
    odds = most.select("wording_key", "maker", _odds(F.element_at("held", F.col("maker")), _sum(F.col("held"))).alias("odds"),
                       _odds(F.element_at("usual", F.col("maker")), _sum(F.col("usual"))).alias("usual_odds"))
    # Whole numbers add up to the same sum in any order.
    votes = odds.where((F.col("odds") > 1) & (F.col("odds") >= min_lift * F.col("usual_odds"))).groupBy("wording_key", "maker").agg(
        F.sum(F.round(F.ln("odds") * 1_000_000).cast("bigint")).alias("votes"))
    named = votes.select("wording_key", "votes", F.element_at(F.array(*[F.lit(b) for b in brands]), F.col("maker")).alias("guess"))
    guesses = named.groupBy("wording_key").agg(F.max(F.struct("votes", "guess")).alias("best")).select("wording_key", "best.guess")
    return titles.join(guesses, "wording_key", "left").select(
        "product_hash", "product_name", "brand", F.coalesce("guess", F.lit(OTHER)).alias("guessed_brand"))
