"""Exact quantiles with linear interpolation at position p * (n - 1) of the ascending values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running_total


def quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """One row per group with ``n`` and one column ``q<i>`` per entry of ``probs``; null values are ignored.

    Spark keeps one count per distinct value of a group in a task, so ``value`` must have a bounded number of them, as
    prices in thousands below a ceiling do.
    """
    found = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(value).alias("n"), F.percentile(value, F.array(*map(F.lit, probs))).alias("found"))
    return found.select(*group, "n", *[F.col("found")[i].alias(f"q{i}") for i in range(len(probs))])


def ranked_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], width: float) -> DataFrame:
    """As :func:`quantiles`, for any number of distinct values.

    Counts per value are added up in cells of ``width``, and only the values at the wanted ranks are kept.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counts = running_total(counts.withColumn("cell", F.floor(F.col("value") / width)), list(group), "cell", ["value"], "n", "before")
    totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("total") - 1)).alias("at"))
                                 for i, p in enumerate(probs)]))
    wanted = totals.withColumn("wanted", wanted).select(*group, "total", "wanted.*")
    share = F.when((F.floor("at") >= F.col("before")) & (F.floor("at") < F.col("before") + F.col("n")), 1 - F.col("at") + F.floor("at")).otherwise(0.0)
    upper = F.when((F.floor("at") + 1 >= F.col("before")) & (F.floor("at") + 1 < F.col("before") + F.col("n")), F.col("at") - F.floor("at")).otherwise(0.0)
    near = counts.join(wanted, list(group)).withColumn("share", share + upper).where("share > 0")
    return near.groupBy(*group).agg(F.max("total").alias("n"), *[
        F.sum(F.when(F.col("i") == i, F.col("share") * F.col("value"))).alias(f"q{i}") for i in range(len(probs))])
