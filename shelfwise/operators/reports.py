"""Market reports over a listings DataFrame (normally the market view).

Every report is a function from DataFrame to DataFrame and collects nothing.
Global figures (totals, bounds, fitted lines) are scalar subqueries, which
Spark evaluates once and hands to every task, so no report needs a cross join
or a single-partition window over the listings themselves.  Modes and firsts
are aggregates over ``struct`` orders with a total order, so they combine
map-side and a hot value costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..schemas import ATTRIBUTE_COLUMNS
from .enrich import SENTINELS
from .stats import quantiles, ranked_quantiles

PRICE = "price_in_millions"

# Price bands of the ten-band histogram: band i covers [5(i-1), 5i) million,
# the last band [45, 50].  Labels use "Jt" (juta, million).
BAND_WIDTH = 5.0
BAND_COUNT = 10
BAND_LABELS = ["< 5Jt", "5-10Jt", "10-15Jt", "15-20Jt", "20-25Jt",
               "25-30Jt", "30-35Jt", "35-40Jt", "40-45Jt", "> 45Jt"]

# Headings of the product table.
PRODUCT_LIST_COLUMNS = {
    "product_name": "Listing",
    "brand": "Maker",
    "series": "Product line",
    "processor_detail": "CPU",
    "gpu": "Graphics chip",
    "ram": "Memory",
    "storage": "Drive",
    "display": "Screen size",
    "price": "Price",
}

# Attributes counted by value_counts, in report order.
VALUE_COUNT_COLUMNS = ["ram", "storage", "brand", "processor_category", "display"]


def _spark(df: DataFrame):
    return df.sparkSession


# ---------------------------------------------------------------- filters


def facet_filter(view: DataFrame, brands: Sequence[str] = ("Asus", "Lenovo"), price_min: float = 5.0,
                 price_max: float = 15.0, processor_category: str = "All", gpu_category: str = "All") -> DataFrame:
    """Keep rows of the chosen brands (empty = all) inside an inclusive price range and categories ('All' = any)."""
    cond = F.col(PRICE).between(F.lit(float(price_min)), F.lit(float(price_max)))
    if brands:
        cond = cond & F.col("brand").isin(list(brands))
    if processor_category != "All":
        cond = cond & (F.col("processor_category") == processor_category)
    if gpu_category != "All":
        cond = cond & (F.col("gpu_category") == gpu_category)
    return view.where(cond)


def drop_unknown(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose attribute is null or its unknown value."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != SENTINELS[column]))


# ---------------------------------------------------------------- modes and KPIs


def value_frequencies(df: DataFrame, column: str, group: Sequence[str] = ()) -> DataFrame:
    """Rows per value of ``column`` (per ``group``)."""
    return df.groupBy(*group, column).agg(F.count(F.lit(1)).alias("n"))


def modal_value(df: DataFrame, column: str, group: Sequence[str] = ()) -> DataFrame:
    """Most frequent value and its count; ties go to the smallest value (binary order)."""
    counts = value_frequencies(df, column, group)
    best = F.min(F.struct((F.lit(0) - F.col("n")).alias("neg"), F.col(column).alias("v"))).alias("_m")
    return counts.groupBy(*group).agg(best).select(
        *group, F.col("_m.v").alias(column), (F.lit(0) - F.col("_m.neg")).alias("n"))


def market_kpis(view: DataFrame) -> DataFrame:
    """Products, mean price, modal brand and modal RAM of the whole view."""
    totals = view.agg(F.count(F.lit(1)).alias("n_products"), F.avg(PRICE).alias("mean_price_millions"))
    brand = modal_value(view, "brand").select(F.col("brand").alias("modal_brand"))
    ram = modal_value(view, "ram").select(F.col("ram").alias("modal_ram"))
    return totals.select(
        "n_products", "mean_price_millions",
        brand.select("modal_brand").scalar().alias("modal_brand"),
        ram.select("modal_ram").scalar().alias("modal_ram"),
    )


def selection_summary(selection: DataFrame) -> DataFrame:
    """Count, mean price and the modal RAM and storage (with counts) of a filtered selection."""
    totals = selection.agg(F.count(F.lit(1)).alias("n"), F.avg(PRICE).alias("mean_price_millions"))
    ram = modal_value(selection, "ram")
    storage = modal_value(selection, "storage")
    return totals.select(
        "n", "mean_price_millions",
        ram.select("ram").scalar().alias("modal_ram"),
        ram.select("n").scalar().alias("modal_ram_n"),
        storage.select("storage").scalar().alias("modal_storage"),
        storage.select("n").scalar().alias("modal_storage_n"),
    )


def facet_values(view: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Sorted distinct values of each attribute: (attribute, value)."""
    long = view.select(*columns).unpivot([], list(columns), "attribute", "value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("attribute", "value")


def price_bounds(view: DataFrame, cap_quantile: float = 0.8) -> DataFrame:
    """Lowest and highest price and the default cap: the truncated interpolated 80th percentile."""
    cap = quantiles(view, [], PRICE, [cap_quantile])
    return view.agg(F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price")).select(
        "min_price", "max_price", F.floor(cap.select("q0").scalar()).cast("bigint").alias("default_cap"))


def series_by_brand(view: DataFrame) -> DataFrame:
    """Distinct series within each brand, sorted."""
    return view.select("brand", "series").distinct().orderBy("brand", "series")


def avg_price_by_brand(view: DataFrame) -> DataFrame:
    """Mean price per brand; rank 1 is the dearest, ties by brand name."""
    per_brand = view.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), F.avg(PRICE).alias("avg_price_millions"))
    # One row per brand: ranking this small aggregate in one partition is cheap.
    order = Window.orderBy(F.col("avg_price_millions").desc(), F.col("brand"))
    return per_brand.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


# ---------------------------------------------------------------- distributions


def price_box_stats(view: DataFrame) -> DataFrame:
    """Per brand: n, min, interpolated quartiles, median, max and IQR of the price."""
    q = quantiles(view, ["brand"], PRICE, [0.25, 0.5, 0.75])
    extremes = view.groupBy("brand").agg(F.min(PRICE).alias("min"), F.max(PRICE).alias("max"))
    return q.join(extremes, "brand").select(
        "brand", "n", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max",
        (F.col("q2") - F.col("q0")).alias("iqr"))


def price_outliers(view: DataFrame, box: DataFrame | None = None, whisker: float = 1.5) -> DataFrame:
    """Rows beyond ``whisker`` IQRs below Q1 or above Q3 of their brand."""
    box = price_box_stats(view) if box is None else box
    fences = box.select("brand", (F.col("q1") - whisker * F.col("iqr")).alias("_lo"),
                        (F.col("q3") + whisker * F.col("iqr")).alias("_hi"))
    joined = view.join(fences, "brand")
    side = F.when(F.col(PRICE) < F.col("_lo"), F.lit("low")).when(F.col(PRICE) > F.col("_hi"), F.lit("high"))
    return joined.select("product_hash", "brand", "product_name", PRICE, side.alias("side")).where(
        F.col("side").isNotNull())


def band_labels(spark) -> DataFrame:
    return spark.createDataFrame(list(enumerate(BAND_LABELS, start=1)), "band int, label string")


def price_histogram(view: DataFrame) -> DataFrame:
    """Ten labelled 5-million bands over [0, 50]; prices above 50 fall in none; empty bands give 0."""
    p = F.col(PRICE)
    band = F.least(F.floor(p / BAND_WIDTH) + 1, F.lit(BAND_COUNT)).cast("int")
    counts = (view.where((p >= 0) & (p <= BAND_WIDTH * BAND_COUNT))
              .groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n")))
    return (band_labels(_spark(view)).join(counts, "band", "left")
            .select("band", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")).orderBy("band"))


def modal_price_band(histogram: DataFrame) -> DataFrame:
    """The band with most rows; ties (and an all-empty histogram) go to the smallest band."""
    return histogram.orderBy(F.col("n").desc(), F.col("band")).limit(1)


def auto_histogram(view: DataFrame, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins between the lowest and highest price; the last bin holds the maximum."""
    bounds = view.agg(F.min(PRICE).alias("lo"), F.max(PRICE).alias("hi"))
    lo0, hi0 = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(bins)
    bin_no = F.least(F.floor((F.col(PRICE) - lo) / width) + 1, F.lit(bins)).cast("int")
    counts = view.where(F.col(PRICE).isNotNull()).groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = _spark(view)
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def value_counts(view: DataFrame, columns: Sequence[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Descending value frequencies per attribute; unknown values are left out ('Other' brand is kept)."""
    long = view.select(*[C.trim_whitespace(c).alias(c) for c in columns]).unpivot([], list(columns), "attribute",
                                                                                 "value")
    unknown = F.col("value").isNull()
    for c in columns:
        if c != "brand":
            unknown = unknown | ((F.col("attribute") == c) & (F.col("value") == SENTINELS[c]))
    counts = long.where(~unknown).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("attribute", F.col("n").desc(), "value")


def category_share(view: DataFrame, column: str = "gpu_category") -> DataFrame:
    """Count and percent (one decimal) of all rows per category."""
    total = view.agg(F.count(F.lit(1))).scalar()
    counts = view.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(column, "n", F.round(F.lit(100.0) * F.col("n") / total, 1).alias("percent")).orderBy(
        F.col("n").desc(), column)


def crosstab(view: DataFrame) -> DataFrame:
    """Long-form counts of CPU x GPU category, brand x CPU category and GPU category x known display."""
    pairs = [
        ("processor_category x gpu_category", view, "processor_category", "gpu_category"),
        ("brand x processor_category", view, "brand", "processor_category"),
        ("gpu_category x display", drop_unknown(view, "display"), "gpu_category", "display"),
    ]
    parts = [df.groupBy(F.col(r).alias("row_value"), F.col(c).alias("column_value"))
             .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "row_value", "column_value", "n")
             for name, df, r, c in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table", "row_value", "column_value")


def median_price_pivot(view: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Median price per known CPU category (rows) and GPU category (columns); empty cells are null."""
    known = drop_unknown(drop_unknown(view, "processor_category"), "gpu_category")
    med = quantiles(known, ["processor_category", "gpu_category"], PRICE, [0.5])
    if columns is None:
        from ..rules.titles import GPU_CATEGORIES
        columns = [c for c in GPU_CATEGORIES if c != SENTINELS["gpu_category"]]
    return (med.groupBy("processor_category").pivot("gpu_category", list(columns)).agg(F.first("q0"))
            .orderBy("processor_category"))


def price_ram_trend(view: DataFrame) -> DataFrame:
    """Points (RAM in GB, price) with one least-squares line fitted over all of them."""
    points = view.select("product_hash", "brand", "gpu_category", C.ram_gb("ram").alias("ram_gb"), PRICE).where(
        F.col("ram_gb").isNotNull() & F.col(PRICE).isNotNull())
    fit = points.agg(F.regr_slope(PRICE, "ram_gb").alias("slope"), F.regr_intercept(PRICE, "ram_gb").alias("b"),
                     F.regr_count(PRICE, "ram_gb").alias("n"))
    slope, intercept = fit.select("slope").scalar(), fit.select("b").scalar()
    return points.select("*", slope.alias("slope"), intercept.alias("intercept"),
                         (intercept + slope * F.col("ram_gb")).alias("fitted"))


def describe_numeric(view: DataFrame, columns: Sequence[str] = ("price_raw", PRICE)) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column."""
    long = view.select("product_hash", *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ["product_hash"], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = ranked_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], 10_000)
    return moments.join(q.drop("n"), "column_name").select(
        "column_name", "count", "mean", F.when(F.col("count") > 1, F.col("std")).alias("std"), "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max").orderBy("column_name")


# ---------------------------------------------------------------- rule audits


def unmatched_rows(df: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS, brand: str | None = None,
                   key: str = "product_hash") -> DataFrame:
    """Rows an attribute's rules left at its unknown value, with the count per attribute.

    One pass gives a row for each unknown attribute; the counts are a single row that every task gets.
    """
    rows = df if brand is None else df.where(F.col("brand") == brand)
    unknown = [F.when(F.col(c) == SENTINELS[c], F.lit(c)) for c in columns]
    counts = rows.agg(F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*map(F.count, unknown)))).scalar()
    listed = rows.select(F.explode(F.array_compact(F.array(*unknown))).alias("attribute"), key, "brand", "product_name")
    return listed.withColumn("unmatched", F.element_at(counts, F.col("attribute"))).orderBy("attribute", key)


def unknown_by_brand(view: DataFrame) -> DataFrame:
    """Titles with no matched series per brand, most first."""
    return (view.where(F.col("series") == SENTINELS["series"]).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("unknown_series")).orderBy(F.col("unknown_series").desc(), "brand"))


def unknown_examples(view: DataFrame, per_brand: int = 3, width: int = 150, order: str = "raw_id") -> DataFrame:
    """The first ``per_brand`` titles per brand with no matched series, cut to ``width`` characters.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so each task sends at most ``k`` rows per brand.
    """
    w = Window.partitionBy("brand").orderBy(F.col(order), F.col("product_hash"))
    ranked = view.where(F.col("series") == SENTINELS["series"]).withColumn("example", F.row_number().over(w))
    return ranked.where(F.col("example") <= per_brand).select(
        "brand", "example", "product_hash", C.abbreviate("product_name", width).alias("product_name")).orderBy(
        "brand", "example")


def phrases(words: Column, lengths: Sequence[int] = (3, 2)) -> Column:
    """Runs of neighbouring words that start with a word of letters only, with their place; longer runs come first."""
    def runs(kind: int, n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))),
                          lambda i: (i + n - 1 <= F.size(words)) & F.get(words, i - 1).rlike("^[a-z]+$"))
        return F.transform(starts, lambda i: F.struct(
            F.lit(kind).alias("kind"), i.alias("pos"), F.array_join(F.slice(words, i, n), " ").alias("phrase")))

    return F.concat(*[runs(kind, n) for kind, n in enumerate(lengths)])


def suggest_rules(view: DataFrame, top_n: int = 5, order: str = "raw_id") -> DataFrame:
    """Most frequent two- and three-word phrases of unmatched titles per brand, with a candidate pattern.

    Ties go to the phrase seen first: title order, three-word phrases before two-word ones, then position.
    """
    titles = view.where(F.col("series") == SENTINELS["series"]).select(
        "brand", F.col(order).alias("_row"), "product_hash", F.split(C.token_text("product_name"), " ").alias("words"))
    found = titles.select("brand", "_row", "product_hash", F.explode(phrases(F.col("words"))).alias("p")).select(
        "brand", "_row", "product_hash", F.col("p.kind").alias("_kind"), F.col("p.pos").alias("_pos"), "p.phrase")
    counts = found.groupBy("brand", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("_row", "product_hash", "_kind", "_pos")).alias("_first"))
    w = Window.partitionBy("brand").orderBy(F.col("n").desc(), F.col("_first"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("brand", "rank", "phrase", "n", C.phrase_pattern("phrase").alias("pattern")).orderBy(
        "brand", "rank")


# ---------------------------------------------------------------- tables, sorts and pages


def product_list(selection: DataFrame) -> DataFrame:
    """The report's product table: renamed attribute columns and the price as '12.35M'."""
    shown = selection.withColumn("price", C.format_millions(PRICE))
    return shown.select(*[F.col(src).alias(dst) for src, dst in PRODUCT_LIST_COLUMNS.items()])


def sorted_listings(view: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cheapest rows by price, ties by key, numbered from 1."""
    top = view.orderBy("price_raw", "product_hash").limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    pos = F.row_number().over(Window.orderBy("price_raw", "product_hash")).cast("int")
    return top.select(pos.alias("position"), "product_hash", "product_name", "brand", "price_raw").orderBy("position")


# Width of the price ranges that a page is looked up in, and rows of a range that are sorted as they are.
INDEX_WIDTH, SORTED_AT_ONCE = 100_000, 10_000


def _place(rows: DataFrame, part: Column, start: int) -> tuple[object, int, int]:
    """The part, in ascending order, that holds row number ``start``; the rows before it and in it."""
    counts = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect())
    before = 0
    for value, n in counts:
        if start < before + n:
            return value, before, n
        before += n
    return None, before, 0


def rows_from(view: DataFrame, start: int) -> tuple[DataFrame, int]:
    """Rows of ``view`` from shortly before row ``start`` of the order by price and key on, and how many come before them.

    Rows are counted by price range, then inside a large range by price, then inside one frequent price by the beginning of
    the key.  Plausible prices have a top, so each list of counts is short.
    """
    price, ranges, keys = F.col("price_raw"), F.floor(F.col("price_raw") / INDEX_WIDTH), F.substring("product_hash", 1, 3)
    low, before, n = _place(view, ranges, start)
    if n <= SORTED_AT_ONCE:
        return view.where(price >= F.lit(low) * INDEX_WIDTH), before
    exact, more, n = _place(view.where(ranges == low), price, start - before)
    if n <= SORTED_AT_ONCE:
        return view.where(price >= exact), before + more
    first, rest, _ = _place(view.where(price == exact), keys, start - before - more)
    return view.where((price > exact) | ((price == exact) & (keys >= first))), before + more + rest


def paginate(view: DataFrame, page: int = 2, page_size: int = 25) -> DataFrame:
    """One 1-based page of the price-sorted rows with row and page totals; rows have a price.

    The page size is clamped to 10..1000 and a page outside 1..total_pages is served as page 1.  Row counts by price range
    lead to the page, so a deep page sorts no more rows than the first one.
    """
    size = max(10, min(1000, int(page_size)))
    total_rows = view.count()
    total_pages = max(1, -(-total_rows // size))
    served = page if 1 <= page <= total_pages else 1
    start = (served - 1) * size
    near, before = rows_from(view, start) if start else (view, 0)
    rows = near.orderBy("price_raw", "product_hash").offset(start - before).limit(size)
    pos = F.row_number().over(Window.orderBy("price_raw", "product_hash")) + F.lit(start)
    return rows.select(pos.cast("bigint").alias("row_number"), "product_hash", "product_name", "price_raw",
                       F.lit(served).cast("int").alias("page"), F.lit(total_rows).cast("bigint").alias("total_rows"),
                       F.lit(total_pages).cast("int").alias("total_pages")).orderBy("row_number")


def top_combinations(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common CPU + GPU category pairs; is_top marks the single most common."""
    counts = view.groupBy("processor_category", "gpu_category").agg(F.count(F.lit(1)).alias("n"))
    combo = F.concat_ws(" + ", "processor_category", "gpu_category")
    top = counts.select(combo.alias("combination"), "processor_category", "gpu_category", "n").orderBy(
        F.col("n").desc(), "combination").limit(k)
    pos = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("combination")))
    return top.select(pos.cast("int").alias("rank"), "*").withColumn("is_top", F.col("rank") == 1).orderBy("rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Over the tables registered as views; the market view is a common table expression.

def _over_view(body: str) -> str:
    from ..plans.market import MARKET_VIEW_SQL
    return f"WITH view AS ({MARKET_VIEW_SQL})\n{body}"


FACET_FILTER_SQL = _over_view("""
SELECT * FROM view WHERE brand IN ('Asus', 'Lenovo') AND price_in_millions BETWEEN 5.0 AND 15.0
""")

AVG_PRICE_BY_BRAND_SQL = _over_view("""
SELECT brand, n, avg_price_millions,
       CAST(row_number() OVER (ORDER BY avg_price_millions DESC, brand) AS INTEGER) AS rank
FROM (SELECT brand, count(*) AS n, avg(price_in_millions) AS avg_price_millions FROM view GROUP BY brand)
""")

PRICE_BOX_STATS_SQL = _over_view("""
SELECT brand, count(*) AS n, min(price_in_millions) AS min,
       quantile_cont(price_in_millions, 0.25) AS q1, quantile_cont(price_in_millions, 0.5) AS median,
       quantile_cont(price_in_millions, 0.75) AS q3, max(price_in_millions) AS max,
       quantile_cont(price_in_millions, 0.75) - quantile_cont(price_in_millions, 0.25) AS iqr
FROM view GROUP BY brand
""")

PRICE_OUTLIERS_SQL = _over_view("""
, box AS (SELECT brand, quantile_cont(price_in_millions, 0.25) AS q1, quantile_cont(price_in_millions, 0.75) AS q3
          FROM view GROUP BY brand)
SELECT product_hash, brand, product_name, price_in_millions,
       CASE WHEN price_in_millions < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM view JOIN box USING (brand)
WHERE price_in_millions < q1 - 1.5 * (q3 - q1) OR price_in_millions > q3 + 1.5 * (q3 - q1)
""")

_BANDS = ", ".join(f"({i}, '{label}')" for i, label in enumerate(BAND_LABELS, start=1))

PRICE_HISTOGRAM_SQL = _over_view(f"""
, bands(band, label) AS (VALUES {_BANDS})
, counted AS (
  SELECT CAST(least(floor(price_in_millions / 5) + 1, 10) AS INTEGER) AS band, count(*) AS n
  FROM view WHERE price_in_millions >= 0 AND price_in_millions <= 50 GROUP BY 1)
SELECT CAST(band AS INTEGER) AS band, label, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bands LEFT JOIN counted USING (band)
""")

MODAL_PRICE_BAND_SQL = f"""
SELECT * FROM ({PRICE_HISTOGRAM_SQL}) ORDER BY n DESC, band LIMIT 1
"""

AUTO_HISTOGRAM_SQL = _over_view("""
, b0 AS (SELECT min(price_in_millions) AS lo0, max(price_in_millions) AS hi0 FROM view)
, b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0)
, bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
, counted AS (
  SELECT CAST(least(floor((price_in_millions - lo) / ((hi - lo) / 20)) + 1, 20) AS INTEGER) AS bin, count(*) AS n
  FROM view, b GROUP BY 1)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 20) AS lower, lo + bin * ((hi - lo) / 20) AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN b LEFT JOIN counted USING (bin)
""")

DESCRIBE_NUMERIC_SQL = _over_view("""
, long AS (
  SELECT 'price_raw' AS column_name, CAST(price_raw AS DOUBLE) AS v FROM view
  UNION ALL SELECT 'price_in_millions', price_in_millions FROM view)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
""")

SORTED_LISTINGS_SQL = _over_view("""
SELECT CAST(row_number() OVER (ORDER BY price_raw, product_hash) AS INTEGER) AS position,
       product_hash, product_name, brand, price_raw
FROM view ORDER BY price_raw, product_hash LIMIT 20
""")

PAGINATE_SQL = _over_view("""
, numbered AS (SELECT row_number() OVER (ORDER BY price_raw, product_hash) AS row_number, * FROM view)
, totals AS (SELECT count(*) AS total_rows, greatest(1, CAST(ceil(count(*) / 25.0) AS INTEGER)) AS total_pages
             FROM view)
, served AS (SELECT total_rows, total_pages, CASE WHEN 2 <= total_pages THEN 2 ELSE 1 END AS page FROM totals)
SELECT CAST(row_number AS BIGINT) AS row_number, product_hash, product_name, price_raw,
       CAST(page AS INTEGER) AS page, CAST(total_rows AS BIGINT) AS total_rows, CAST(total_pages AS INTEGER) AS total_pages
FROM numbered, served
WHERE row_number > (page - 1) * 25 AND row_number <= page * 25
""")

PRICE_BOUNDS_SQL = _over_view("""
SELECT min(price_in_millions) AS min_price, max(price_in_millions) AS max_price,
       CAST(floor(quantile_cont(price_in_millions, 0.8)) AS BIGINT) AS default_cap
FROM view
""")

MARKET_KPIS_BRAND_SQL = _over_view("""
SELECT count(*) AS n_products, avg(price_in_millions) AS mean_price_millions,
       (SELECT brand FROM view GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS modal_brand
FROM view
""")
