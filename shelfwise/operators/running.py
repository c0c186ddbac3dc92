"""Running totals over very long sequences without one task holding a whole sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[Column | str], value: str,
                  total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows before each row of its ``group``.

    Rows follow ``bucket`` first and ``order`` within it; together these must order a group's rows fully.
    ``bucket`` comes from the data and cuts a group into parts small enough for one task each.  Its own totals are
    summed first, so only a table with one row per bucket is ordered across a whole group.
    """
    before = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    sums = rows.groupBy(*group, bucket).agg(F.sum(value).alias("bucket_sum"))
    starts = sums.select(
        *[F.col(c).alias(f"start_{c}") for c in [*group, bucket]],
        F.coalesce(F.sum("bucket_sum").over(before.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn("inside_total", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.lit(True)
    for c in [*group, bucket]:
        same = same & own[c].eqNullSafe(starts[f"start_{c}"])
    return own.join(starts, same).select(
        *[own[c] for c in rows.columns], (F.col("bucket_start") + F.col("inside_total")).alias(total))
