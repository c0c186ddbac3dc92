"""Near-duplicate texts by SimHash fingerprints, linked through an index of their bytes.

Two 64-bit fingerprints that differ in at most three bits agree in at least five of their eight bytes.
The index therefore lists each fingerprint under chosen sets of byte positions, such that any five agreeing
positions hold one whole set.  Fingerprints meeting in a list have their shared bytes counted; pairs that reach
the guaranteed count are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components

POSITIONS = 8
HASH_SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
# Members of one index list that are compared with each other in one step.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[k:] for k in range(min(shingle, len(words)))]
    shingles = map(b" ".join, zip(*parts))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T
    ones = np.concatenate([np.bincount(c, minlength=256) @ BITS_OF_BYTE for c in columns])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) of every row of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "bits"])

    return docs.select(F.col("doc_id").cast("long"), text_hash(), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, text_hash long, bits long")


def text_hash() -> Column:
    """Tells texts of one document apart."""
    return F.xxhash64(F.col("text").cast("string"))


def covering_positions(agreeing: int, key_bytes: int) -> list[tuple[int, ...]]:
    """Sets of ``key_bytes`` positions such that any ``agreeing`` positions contain one of them whole."""
    left = set(combinations(range(POSITIONS), agreeing))
    chosen = []
    while left:
        best = max(combinations(range(POSITIONS), key_bytes), key=lambda k: sum(set(k) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def linked(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the lowest position that it reaches through links among ``bits``."""
    near = np.empty((len(bits), len(bits)), bool)
    for start in range(0, len(bits), 256):
        differing = bits[start:start + 256, None] ^ bits[None, :]
        shared = (differing[..., None].view(np.uint8) == 0).sum(axis=-1)
        near[start:start + 256] = (shared >= POSITIONS - max_distance) & (np.bitwise_count(differing) <= max_distance)
    return lowest_reached(near)


def lowest_reached(near: np.ndarray) -> np.ndarray:
    """Component of each row of a symmetric matrix of links, as the component's lowest row number."""
    reached = np.full(len(near), -1)
    for first in range(len(near)):
        if reached[first] < 0:
            reached[first], edge = first, near[first]
            while (new := np.flatnonzero(edge & (reached < 0))).size:
                reached[new] = first
                edge = near[new].any(axis=0)
    return reached


def fingerprint_links(prints: DataFrame, max_distance: int = 3, key_bytes: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_distance`` bits, directly or in steps.

    ``prints`` holds each distinct ``bits`` once with an ``id``.  Lists longer than a block are compared block
    against block in separate groups, so no list has to fit in one task.  Only the links needed to keep a list's
    members connected are returned, not every pair.  Longer keys make shorter lists at the price of more of them.
    """
    if max_distance + key_bytes > POSITIONS:
        raise ValueError("max_distance and key_bytes may add up to 8 at most")
    keys = []
    for k, positions in enumerate(covering_positions(POSITIONS - max_distance, key_bytes)):
        mask = sum(0xFF << (8 * p) for p in positions)
        mask -= (1 << 64) * (mask >> 63)
        keys.append(F.struct(F.lit(k).alias("k"), F.col("bits").bitwiseAND(F.lit(mask)).alias("v")))
    listed = prints.select("id", "bits", F.explode(F.array(*keys)).alias("key")).select("id", "bits", "key.k", "key.v")
    long_lists = listed.groupBy("k", "v").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    cells = listed.join(long_lists, ["k", "v"]).withColumn("own", own).withColumn("blocks", blocks)
    cells = cells.withColumn("other", F.explode(F.expr(
        "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))")))
    cells = cells.groupBy("k", "v", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("id", "bits")).alias("members"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ids = lists.flatten().field(0).to_numpy(zero_copy_only=False)
            bits = lists.flatten().field(1).to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
            a, b = [], []
            for start, end in zip(ends[:-1], ends[1:]):
                reached = linked(bits[start:end], max_distance)
                moved = np.flatnonzero(reached != np.arange(end - start))
                a.append(ids[start + moved])
                b.append(ids[start + reached[moved]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64)) for x in (a, b)], ["a", "b"])

    return cells.select("members").mapInArrow(work, "a long, b long")


def grouped(docs: DataFrame, shingle: int = 3, max_distance: int = 3, key_bytes: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits`` and ``component_id`` of every row of ``docs``."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), max_distance, key_bytes))
    named = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "text_hash", "bits", "component_id")


def near_duplicate_groups(docs: DataFrame, **options: int) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that differ in at most ``max_distance`` (3) bits;
    shingles have ``shingle`` (3) words.  Null and empty texts have fingerprint zero and are linked like any other.  Columns
    other than ``doc_id`` and ``text`` are ignored; repeated rows stay; an empty table gives an empty result.  Rows with a
    null ``doc_id`` take part only through rows with an equal fingerprint.
    """
    return grouped(docs, **options).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest ``doc_id``; columns are kept.

    Texts that share an id are judged apart, so an id keeps each of its texts that resembles no document with a smaller id.
    Of rows equal in id and text one stays.
    """
    rows = stored(grouped(docs, **options).groupBy("doc_id", "text_hash").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")), "group-members")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))

    def among(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash"))
        return docs.join(keys, docs["doc_id"].cast("long").eqNullSafe(keys["key_id"]) & (text_hash() == keys["key_hash"]), how)

    repeated = rows.where(first & (F.col("n") > 1))
    once = among(rows.where(~first | (F.col("n") > 1)), "left_anti")
    return once.unionByName(among(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
