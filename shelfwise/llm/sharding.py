"""Shards of near-equal size by histogram sort.

Rows get a key; splitters between shards are found by counting the exact bytes below candidate boundaries and
refining the candidates around each wanted size.  Only then are rows exchanged, once, by shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

KEY_BITS = 62
# Low key bits that tell rows of equal text apart, so that a frequent text can be split where it must.
ROW_BITS = 22
# Candidate boundaries tried at once inside each open range of keys.
PROBES = 4096


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus ``8``), ``text_crc32`` and a key under which equal texts are neighbours."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + ROW_BITS)
    low = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ROW_BITS)
    return docs.select(
        F.col("doc_id"), (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        (F.shiftleft(high, ROW_BITS) + low).alias("shard_key"))


def splitters(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys that start shards 1, 2, ...; the bytes below each are within ``tolerance`` of a shard of the wanted size.

    Each round sums sizes between candidate boundaries over all rows and keeps, for every splitter, the range in
    which the wanted size is passed.  A range ends at a single row or key at the latest.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = [total * k / shards for k in range(1, shards)]
    found: dict[int, int] = {}
    below = {(0, 1 << KEY_BITS): 0}  # open ranges of keys, with the bytes below them
    place = dict.fromkeys(range(len(wanted)), (0, 1 << KEY_BITS))
    while place:
        open_ranges = sorted(set(place.values()))
        index, step = F.lit(None).cast("long"), {}
        for k, (low, high) in enumerate(open_ranges):
            step[k] = max(1, -(-(high - low) // PROBES))
            cell = F.expr(f"{k * PROBES} + (shard_key - {low}L) div {step[k]}L")
            index = F.when((F.col("shard_key") >= low) & (F.col("shard_key") < high), cell).otherwise(index)
        counted = {r.cell: r for r in rows.groupBy(index.alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n")).where("cell is not null").collect()}
        following = {}
        for k, (low, high) in enumerate(open_ranges):
            passed = below[low, high]
            waiting = sorted(s for s, at in place.items() if at == (low, high))
            for cell in range(PROBES):
                start, end = low + cell * step[k], min(high, low + (cell + 1) * step[k])
                held = counted.get(k * PROBES + cell)
                upto = passed + (held.bytes if held else 0)
                while waiting and (upto >= wanted[waiting[0]] or end >= high):
                    s = waiting.pop(0)
                    nearest = min((abs(passed - wanted[s]), start), (abs(upto - wanted[s]), end))
                    if nearest[0] <= tolerance * total / shards or end - start <= 1 or held.n <= 1:
                        found[s] = nearest[1]
                    else:
                        following[s], below[start, end] = (start, end), passed
                passed = upto
                if not waiting:
                    break
        place = following
    return [found[s] for s in range(len(wanted))]


def assign_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.001) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    Shards hold near-equal bytes; rows of equal text lie together unless a boundary has to pass between them.  Slots
    count from 0 without gaps in each shard.  Null texts count as empty, repeated rows stay, other columns are
    ignored and an empty table gives an empty result.
    """
    rows = stored(keyed(docs), "shard-keys")
    shard = sum((F.when(F.col("shard_key") >= key, 1).otherwise(0) for key in splitters(rows, shards, tolerance)), F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn(
        "part", F.shiftright("shard_key", KEY_BITS - 10)).withColumn("piece", F.col("shard_key").bitwiseAND(1023))
    # Rows are numbered in small parts of a shard; each part starts where the parts before it end.
    parts = placed.groupBy("shard", "part", "piece").agg(F.count("*").alias("n"))
    inner = parts.withColumn("inner", F.sum("n").over(Window.partitionBy("shard", "part").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)))
    outer = parts.groupBy("shard", "part").agg(F.sum("n").alias("n")).withColumn(
        "outer", F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    starts = inner.join(outer.select("shard", "part", "outer"), ["shard", "part"]).select(
        "shard", "part", "piece", (F.coalesce("inner", F.lit(0)) + F.coalesce("outer", F.lit(0))).alias("first_slot"))
    own = F.row_number().over(Window.partitionBy("shard", "part", "piece").orderBy("shard_key", "doc_id", "text_crc32")) - 1
    return placed.withColumn("own", own).join(starts, ["shard", "part", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("own")).cast("long").alias("slot"))
