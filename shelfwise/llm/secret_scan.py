"""Secrets in texts, found once per distinct content.

A text is known by the hash of its content.  The ledger lists which content has been scanned under which version of
the rules; a scan reads only content that the ledger lacks, and its findings are joined back to every document that
holds the content.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import finished_tables, stored, work_dir

# Kind, pattern, group whose length counts, least length.  The order breaks ties between spans of equal start.
RULES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 40),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]
BASE_KINDS = ("assign", "access", "hex")
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
LEDGER = ("blob string, rules string, spans array<struct<kind:string,start:int,end:int>>, "
          "covered array<struct<start:int,end:int>>")
MASK = "[SECRET]"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start, then by the rules' order."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[group]) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def merged(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The stretches of text that ``spans`` cover, without overlaps."""
    out: list[tuple[int, int]] = []
    for _, start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def content_blob(text: str = "text") -> Column:
    """The SHA-256 of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


class Ledger:
    """What has been scanned, kept as tables in one folder and only ever added to.

    Each scan adds a table; one that did not end is left out and its content scanned again.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or work_dir(spark, "secret-ledger")

    def rows(self) -> DataFrame:
        """Content scanned under the present rules; content that two scans met at once is listed once."""
        parts = [f"{self.folder}/{name}" for name in finished_tables(self.spark, self.folder)]
        known = self.spark.read.schema(LEDGER).parquet(*parts) if parts else self.spark.createDataFrame([], LEDGER)
        return known.where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"])

    def add(self, docs: DataFrame) -> DataFrame:
        """Scan what is new in ``docs``, which may hold any number of versions of each document; return :meth:`rows`."""
        blobs = stored(docs.select(content_blob().alias("blob")).distinct(), "text-blobs")
        unseen = blobs.join(self.rows(), "blob", "left_anti")
        if not unseen.isEmpty():
            scan_texts(docs.select(content_blob().alias("blob"), F.col("text").cast("string").alias("text")).join(
                unseen, "blob", "left_semi")).write.parquet(f"{self.folder}/{uuid.uuid4().hex}")
        return self.rows()


def scan_texts(blobs: DataFrame) -> DataFrame:
    """Ledger rows for the ``text`` of each distinct ``blob``.

    Content without findings is listed, too, so that it is never scanned again.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("blob", pa.string()), ("rules", pa.string()),
            ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
            ("covered", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            rows = []
            for blob, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                spans = find_secrets(text.as_py() or "")
                rows.append({"blob": blob, "rules": RULES_VERSION,
                             "spans": [{"kind": k, "start": a, "end": b} for k, a, b in spans],
                             "covered": [{"start": a, "end": b} for a, b in merged(spans)]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return blobs.dropDuplicates(["blob"]).mapInArrow(work, LEDGER)


def findings(docs: DataFrame, ledger: Ledger | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row of ``docs``; texts without secrets have none.

    Only content that ``ledger`` (default: the one in the session's work folder) lacks is scanned.  Null texts count as empty,
    repeated rows stay, other columns are ignored and an empty table gives an empty result.
    """
    known = (ledger or Ledger(docs.sparkSession)).add(docs).where(F.size("spans") > 0).select("blob", "spans")
    held = docs.select("doc_id", content_blob().alias("blob"))
    return held.join(known, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")).alias("spans"))


def redact(docs: DataFrame, ledger: Ledger | None = None) -> DataFrame:
    """``docs`` with each secret replaced by a mask; every row and column stays, whatever its name, and null texts stay null."""
    known = (ledger or Ledger(docs.sparkSession)).add(docs).where(F.size("covered") > 0).select("blob", "covered")
    clean = F.expr(f"""array_join(transform(sequence(0, size(covered)), k -> substring(row.text,
        if(k = 0, 0, get(covered, k - 1).end) + 1,
        coalesce(get(covered, k).start, length(row.text)) - if(k = 0, 0, get(covered, k - 1).end))), '{MASK}')""")
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), content_blob().alias("blob"))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(clean)
    return held.join(known, "blob", "left").select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
