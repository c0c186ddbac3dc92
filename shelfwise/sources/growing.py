"""Tables that grow by files: what they hold for each crawl, found by reading only files not read before."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import data_files, finished_tables, fingerprint
from .tables import scan_table, table_path

RECORD = "files array<string>, crawls array<struct<scraped_at:timestamp,rows:bigint,digest:decimal(38,0)>>"


def table_identity(spark: SparkSession, root: str, name: str) -> str:
    """What names a table while it grows: its folder.  A table of a single file cannot grow; another file is another table."""
    path = table_path(root, name)
    files = data_files(spark, path)
    single = len(files) == 1 and next(iter(files)).endswith(f"/{name}.parquet")
    return fingerprint(path, *files.values()) if single else fingerprint(path)


def row_digest() -> F.Column:
    """Sum of a hash of each observation: equal for equal rows in any order, and additive over parts of a table."""
    return F.coalesce(F.sum(F.xxhash64("raw_id", "product_name", "price_raw").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")


def crawl_sums(raw: DataFrame) -> DataFrame:
    """``rows`` and ``digest`` of every crawl: a short table."""
    return raw.where(F.col("scraped_at").isNotNull()).groupBy("scraped_at").agg(
        F.count(F.lit(1)).alias("rows"), row_digest().alias("digest"))


def content_texts(sums: list[T.Row]) -> dict[datetime, str]:
    """One text per crawl from rows of :func:`crawl_sums`, those of a crawl added up; equal texts mean equal observations."""
    rows, digests = Counter(), Counter()
    for r in sums:
        rows[r["scraped_at"]] += r["rows"]
        digests[r["scraped_at"]] += int(r["digest"])
    return {crawl: f"{n}:{digests[crawl]}" for crawl, n in rows.items()}


def recorded_contents(spark: SparkSession, root: str, name: str, record: str) -> dict[datetime, str]:
    """The contents of every crawl of a table of observations, kept in the folder ``record``.

    Each entry of the record covers some files.  An entry counts while all of its files are there unchanged; files that no
    entry covers are read and get an entry of their own.
    """
    files = {f"{path}:{state}": path for path, state in data_files(spark, table_path(root, name)).items()}
    names = finished_tables(spark, record)
    entries = spark.read.schema(RECORD).parquet(*[f"{record}/{n}" for n in names]).collect() if names else []
    left, sums = set(files), []
    for entry in entries:
        if left.issuperset(entry["files"]):
            left.difference_update(entry["files"])
            sums += entry["crawls"]
    if left:
        held = scan_table(spark, root, name)
        if len(left) < len(files):
            held = spark.read.schema(held.schema).option("basePath", table_path(root, name)).parquet(*[files[f] for f in left])
        new = crawl_sums(held).collect()
        row = (sorted(left), [tuple(r) for r in new])
        spark.createDataFrame([row], RECORD).write.parquet(f"{record}/{len(names):06d}-{uuid.uuid4().hex}")
        sums += new
    return content_texts(sums)
