"""Enrichment: add the nine title attributes to a listings table.

All attributes are native column expressions, applied in one projection with
no shuffle.  Categories are computed from the detail columns, so the stages are
added in two ``withColumns`` steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules import titles
from ..rules.brand import BRANDS, brand_expr

SENTINELS = {
    "brand": "Other",
    "series": "Unknown",
    "processor_detail": "Unknown Processor",
    "processor_category": "Unknown Category",
    "gpu": "Unknown Graphics",
    "gpu_category": "Other GPU",
    "ram": "Unknown RAM",
    "storage": "Unknown Storage",
    "display": "Unknown",
}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``spark.sql.shuffle.partitions`` tasks for CPU-heavy row work."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def enrich_brand(df: DataFrame, title: str = "product_name", brands: Sequence[str] = BRANDS) -> DataFrame:
    return df.withColumn("brand", brand_expr(F.col(title), brands))


def title_attributes(df: DataFrame, title: str = "product_name", brands: Sequence[str] = BRANDS,
                     needed: Column | None = None) -> DataFrame:
    """Add the nine attributes to every row, evaluating the rules on each row's title.

    Rows for which ``needed`` is false get nulls and cost no rule work.
    """
    needed = F.lit(True) if needed is None else needed

    def parts(text: Column) -> Column:
        return F.struct(titles.series(text).alias("series"), titles.processor(text).alias("processor_detail"),
                        titles.graphics(text).alias("gpu"), titles.memory(text).alias("ram"),
                        titles.storage(text).alias("storage"), titles.display(text).alias("display"))

    # Inside transform() Spark evaluates the many patterns as they are instead of compiling code for them, and
    # prepares the text once.
    found = F.transform(F.when(needed, F.array(titles.plain(F.col(title)))), parts)[0]
    attrs = df.withColumns({"brand": F.when(needed, brand_expr(F.col(title), brands)), "_parts": found})
    attrs = attrs.select(*df.columns, "brand", "_parts.*")
    return attrs.withColumns({
        "processor_category": titles.processor_category(F.col("processor_detail")),
        "gpu_category": titles.graphics_category(F.col("gpu")),
    })


def enrich_listings(df: DataFrame, title: str = "product_name",
                    brands: Sequence[str] = BRANDS) -> DataFrame:
    """Add brand, series, processor detail and category, GPU and category, RAM, storage and display.

    The attributes depend on the title alone, so the rules run once per
    distinct title (a partial aggregation, combined map-side even when one
    title repeats across a large share of the rows) and the result is joined
    back on the title.  Adaptive execution splits a join partition that a hot
    title makes large; the title side holds one row per title.  The distinct
    titles are spread over the shuffle partitions before the rules run, since
    adaptive coalescing would otherwise pack this small but CPU-heavy table into
    a few tasks.
    """
    names = spread(df.select(F.col(title).alias("_title")).distinct())
    attrs = title_attributes(names, "_title", brands)
    joined = df.join(attrs, df[title].eqNullSafe(attrs["_title"]), "left")
    return joined.select(*[df[c] for c in df.columns], *[attrs[c] for c in ATTRIBUTE_ORDER])


# Attribute columns in the order enrichment adds them.
ATTRIBUTE_ORDER = ["brand", "series", "processor_detail", "gpu", "ram", "storage", "display",
                   "processor_category", "gpu_category"]


def title_dictionary(titles: DataFrame, title: str = "product_name") -> DataFrame:
    """The nine attributes of every distinct title: the table :func:`enrich_from_dictionary` reads."""
    distinct = spread(titles.select(F.col(title).alias("_title")).distinct())
    return title_attributes(distinct, "_title").withColumnRenamed("_title", "title")


def enrich_from_dictionary(df: DataFrame, dictionary: DataFrame, title: str = "product_name") -> DataFrame:
    """:func:`enrich_listings` that looks titles up in a committed dictionary first.

    Titles the dictionary lacks are enriched here, so the result equals
    :func:`enrich_listings` for any input; only new titles cost rule work.
    The rules run on the joined rows, so ``df`` is computed once.
    """
    known = dictionary.select("title", F.struct(*ATTRIBUTE_ORDER).alias("_known"))
    joined = df.join(known, df[title].eqNullSafe(known["title"]), "left").select(*[df[c] for c in df.columns], "_known")
    found = F.col("_known").isNotNull()
    attrs = title_attributes(joined, title, needed=~found)
    return attrs.select(*df.columns, *[F.when(found, F.col(f"_known.{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTE_ORDER])
