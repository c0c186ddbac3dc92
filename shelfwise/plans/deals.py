"""What a laptop of the market view offers for its price, compared with the rest of the market."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.dedup import number_rows
from ..operators.enrich import SENTINELS

KINDS = ["processor_category", "gpu_category"]
SIZES = ["ram_gb", "storage_gb"]
HARDWARE_COLUMNS = [*KINDS, "ram", "storage"]


def with_hardware(view: DataFrame) -> DataFrame:
    """Products with comparable hardware columns: two categories and two sizes in GB, null where the title doesn't tell."""
    def known(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(SENTINELS[c]))

    terabytes = F.regexp_extract("storage", r"^(\d+)TB$", 1).try_cast("bigint") * 1024
    return view.select("product_hash", "product_name", "brand", "price_raw", *[known(c).alias(c) for c in KINDS],
                       C.ram_gb("ram").cast("bigint").alias("ram_gb"), F.coalesce(terabytes, C.ram_gb("storage").cast("bigint")).alias("storage_gb"))


def cheaper_equivalents(view: DataFrame) -> DataFrame:
    """For every product the cheapest one with the same categories and at least its RAM and storage, if that costs less.

    Products are first reduced to the cheapest of each configuration, so only configurations are compared.
    """
    products = with_hardware(view).drop("brand")
    cells = products.dropna(subset=[*KINDS, *SIZES]).groupBy(*KINDS, *SIZES).agg(F.min(F.struct("price_raw", "product_hash")).alias("cheapest"))
    larger = cells.select(*KINDS, F.col("ram_gb").alias("more_ram"), F.col("storage_gb").alias("more_storage"), F.col("cheapest").alias("offer"))
    best = cells.join(larger, KINDS).where("more_ram >= ram_gb and more_storage >= storage_gb").groupBy(*KINDS, *SIZES).agg(
        F.min("offer").alias("offer"))
    less = F.col("offer.price_raw") < F.col("price_raw")
    return products.join(best, [*KINDS, *SIZES], "left").select(
        "product_hash", "product_name", "price_raw", *KINDS, *SIZES, F.when(less, F.col("offer.product_hash")).alias("alternative_hash"),
        F.when(less, F.col("offer.price_raw")).alias("alternative_price"))


def price_performance_ranking(view: DataFrame) -> DataFrame:
    """Laptops by how far they are priced below what their hardware usually costs, best deal first.

    A regression of the logarithm of the price on processor and graphics category, RAM and storage gives the usual
    price.  Products without a known processor category and RAM, such as bags, take no part; unknown graphics
    and storage count as kinds of their own.  ``saving_share`` is negative for products dearer than usual.
    """
    rows = with_hardware(view).where("processor_category is not null and ram_gb > 0 and price_raw > 0").withColumns({
        "graphics": F.coalesce("gpu_category", F.lit(SENTINELS["gpu_category"])), "log_price": F.ln("price_raw"), "log_ram": F.log2("ram_gb"),
        "log_storage": F.coalesce(F.log2("storage_gb"), F.lit(0.0)), "no_storage": F.col("storage_gb").isNull().cast("double")})
    if rows.isEmpty():
        usual = rows.withColumn("usual", F.lit(None).cast("double"))
    else:
        kinds = ["processor_category", "graphics"]
        coded, flags = [f"{c}_code" for c in kinds], [f"{c}_flags" for c in kinds]
        model = Pipeline(stages=[
            StringIndexer(inputCols=kinds, outputCols=coded, stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=coded, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=[*flags, "log_ram", "log_storage", "no_storage"], outputCol="features"),
            # A little shrinkage keeps the fit unique, as the flags of a category add up to one.
            LinearRegression(labelCol="log_price", predictionCol="usual", solver="normal", regParam=1e-4)]).fit(rows)
        usual = model.transform(rows)
    usual = usual.withColumn("usual_price", F.round(F.exp("usual")).cast("bigint"))
    usual = usual.withColumn("saving_share", 1 - F.col("price_raw") / F.col("usual_price"))
    ranked = number_rows(usual.withColumn("cell", -F.floor(F.col("saving_share") * 1000)), "cell", [F.desc("saving_share"), "product_hash"], id_col="place")
    return ranked.select("place", "product_hash", "product_name", "brand", *KINDS, *SIZES, "price_raw", "usual_price", "saving_share")
