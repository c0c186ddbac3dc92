"""Reading the stored tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy,
so Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas

KNOWN = {
    "products_raw": schemas.RAW_OBSERVATIONS,
    "listing_pages": schemas.LISTING_PAGES,
    "price_corrections": schemas.PRICE_CORRECTIONS,
    "changes_log": schemas.CHANGES_LOG,
    "etl_runs": schemas.ETL_RUNS,
    "snapshot_markers": schemas.SNAPSHOT_MARKERS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, with its declared schema when it has one."""
    path = table_path(root, name)
    if name not in KNOWN:
        return spark.read.parquet(path)
    # Only columns that the files have: a declared one that is missing must be missed, not read as null.
    held = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([f for f in KNOWN[name].fields if f.name in held])).parquet(path)


def raw_observations(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "products_raw")
