"""Mixing sources to target weights.

The mix is dealt out in blocks of equal word counts.  Sainte-Laguë apportionment gives each source a whole number of
blocks for each output shard; which of a source's blocks are taken follows a seeded order.  Sources of like size are dealt
together, in blocks that suit them, so that small ones near their targets however large the others are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.running import running_total
from ..session import stored

WEIGHTS = (5, 2, 1)
# Blocks that the whole mix is cut into; a source's share is met to within about one block.
BLOCKS = 65536
# A source's target is cut into at least this many blocks, or into single words.
LEAST_BLOCKS = 128
SHARDS = 64


def word_count(text: str = "text") -> F.Column:
    """Number of words, as runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source with ``source_size`` and its ``target`` words.

    Sources take the weights in turn, ordered by code point with null last, and share ``share`` times all words.  No
    target passes ``most`` times its source's size; what is over goes to the others by weight.  The level at which the
    shares settle is the highest one found when sources are filled up in order of size for weight.
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    own = own.withColumn("place", place).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(filled), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0)))
    own = own.withColumn("level", level)
    target = F.least(most * F.col("source_size"), F.max("level").over(whole) * F.col("weight"))
    return own.select("source", "source_size", "place", target.cast("double").alias("target"))


def with_blocks(targets: DataFrame, block: int) -> DataFrame:
    """Add ``block_size``, the words in a block of each source, and ``n_blocks``; the last block may be shorter.

    Block sizes are powers of two that cut a source's target in ``LEAST_BLOCKS`` blocks at least, and ``block`` at most.
    """
    power = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(F.col("target") / LEAST_BLOCKS, F.lit(1.0)))))
    own = F.least(F.lit(block), power).cast("long")
    return targets.withColumn("block_size", own).withColumn(
        "n_blocks", F.expr("(source_size - 1) div block_size + 1"))


def block_quotas(targets: DataFrame, most: float) -> DataFrame:
    """How many blocks each source gives to the mix: ``place``, ``n_blocks`` and ``quota``.

    Among the sources with blocks of one size, blocks go by highest quotients ``target / (2 k + 1)``, and no source gets more
    than ``most`` times its own.
    """
    alike = Window.partitionBy("block_size")
    asked = targets.withColumn("seats", F.round(F.sum("target").over(alike) / F.col("block_size")))
    asked = asked.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(most * F.col("n_blocks")) - 1)))
    seat = F.row_number().over(alike.orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), "place", "k"))
    return asked.withColumn("seat", seat).where(F.col("seat") <= F.col("seats")).groupBy("place", "n_blocks").agg(
        F.count("*").alias("quota"))


def chosen_blocks(targets: DataFrame, shards: int, most: float, seed: int) -> DataFrame:
    """Every block of every source: ``place``, ``block`` and ``dealt_to``, the shards that take it, one for each time.

    A source's quota goes to the shards in turn, so their shares of each source differ by one block at most.
    """
    targets = targets.where("source_size > 0")
    earlier = F.sum("quota").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    dealt = block_quotas(targets, most).withColumn("earlier", F.coalesce(earlier, F.lit(0))).where("quota > 0")
    dealt = dealt.withColumn("k", F.explode(F.expr("sequence(0L, quota - 1)"))).groupBy(
        "place", (F.col("k") % F.col("n_blocks")).alias("turn")).agg(
        F.sort_array(F.collect_list(((F.col("earlier") + F.col("k")) % shards).cast("int"))).alias("dealt_to"))
    blocks = targets.withColumn("block", F.explode(F.expr("sequence(0L, n_blocks - 1)")))
    turn = F.row_number().over(Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")) - 1
    return blocks.withColumn("turn", turn.cast("long")).join(dealt, ["place", "turn"], "left").select(
        "place", "block", F.coalesce("dealt_to", F.expr("cast(array() as array<int>)")).alias("dealt_to"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        blocks: int = BLOCKS, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes from a document, repeats included, and never passes ``most`` (a whole
    number) times its size.  ``shards`` lists which stretches these are: ``words`` words from the document's word ``first``
    (counted from 0) on go to ``shard``.  The same rows and seed give the same mix.  Null texts have size 0, a null source is a source,
    repeated rows count each, other columns are ignored and an empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")))
    sizes = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"),
                               order.alias("place_in_source")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    asked = targets.agg(F.sum("target")).first()[0] or 0
    block = max(1, -(-int(asked) // blocks))
    targets = with_blocks(targets, block)
    taken = stored(chosen_blocks(targets, shards, most, seed), "mix-blocks")
    known = targets.select(F.col("source").alias("s"), "place", "source_size", "target", "block_size")
    own = F.col("source").eqNullSafe(F.col("s"))
    rows = running_total(sizes.where("size > 0").withColumn("part", F.shiftright("place_in_source", 50)), ["source"], "part",
                         ["place_in_source", "doc_id"], "size", "start").join(known, own)
    rows = rows.withColumn("block", F.explode(F.expr("sequence(start div block_size, (start + size - 1) div block_size)")))
    first = F.greatest(F.col("block") * F.col("block_size") - F.col("start"), F.lit(0))
    words = F.least((F.col("block") + 1) * F.col("block_size") - F.col("start"), "size") - first
    rows = rows.join(taken, ["place", "block"]).withColumn("first", first).withColumn("words", words)
    stretches = F.expr("transform(dealt_to, x -> struct(x as shard, first, words))")
    # Rows with words of one source start at different places, so repeated rows stay apart.
    rows = rows.groupBy("doc_id", "source", "size", "source_size", "target", "start").agg(
        F.sum(F.col("words") * F.size("dealt_to")).alias("taken"),
        F.array_sort(F.flatten(F.collect_list(stretches))).alias("shards")).drop("start")
    wordless = sizes.where("size = 0").join(known, own).select(
        "doc_id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"),
        F.expr("cast(array() as array<struct<shard:int,first:bigint,words:bigint>>)").alias("shards"))
    return rows.union(wordless)


def apply_mix(docs: DataFrame, seed: int = 17, **options: float) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as its taken share says, all columns kept.

    A fraction of a document is rounded up or down by a seeded draw, so sources keep their targets without cutting
    texts.  Rows without words stay once.
    """
    taken = mix(docs, seed=seed, **options).where("size > 0").groupBy("doc_id").agg(
        (F.sum("taken") / F.sum("size")).alias("rate"))
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = taken.select(F.col("doc_id").alias("mixed_doc_id"), F.floor(F.col("rate") + draw).cast("int").alias("mixed_copies"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_doc_id"]), "left")
    repeated = joined.withColumn("mixed_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("mixed_copies", F.lit(1)))))
    return repeated.select(*[docs[c] for c in docs.columns])
