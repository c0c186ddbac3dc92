"""Hard negatives of embeddings by a vertical scan with shrinking candidates.

Groups of rows are kept by column: one run of numbers for each dimension.  For an anchor, dimensions are read in the order
of the anchor's magnitudes.  After a few of them the smallest and largest contributions that the unread ones can still
make bound every row's inner product, and rows that cannot be among the wanted ones leave the candidate set.  What is
left after the last dimension is exact.

One scan finds each anchor's nearest rows of its own label, its positives.  Each positive's score sets a window, and a
second scan finds the highest-scoring rows of other labels inside each window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Rows and anchors that one task compares at most.
MOST_ROWS, MOST_ANCHORS = 1 << 18, 1 << 14
# Dimensions read between two looks at the candidates.
STEP = 8
# Scaled components from this size on are left out, as inner products of such vectors may not fit in a long.
MOST_COMPONENT = 1 << 27


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the components times ``scale`` rounded down, of all rows that can take part."""
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    fits = F.forall("v", lambda x: F.coalesce(F.abs(x * scale) < MOST_COMPONENT, F.lit(False)))
    rows = rows.where("vec_id is not null and label is not null and size(v) > 0").where(fits)
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("int")))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")


def scan(columns: np.ndarray, ends: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, windows: np.ndarray,
         most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose inner product with ``anchor`` is among the ``most`` highest of some window, and their products.

    ``columns`` has one row for each dimension, ``ends`` its smallest and largest component, ``candidates`` are positions in
    it, and ``windows`` have a least and a greatest product, both inclusive.  All rows that tie with the last place are
    returned.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    by_end = anchor[:, None] * ends
    # What the dimensions from a place of the order on can still add, at least and at most.
    low = np.concatenate([np.cumsum(by_end.min(axis=1)[order][::-1])[::-1], [0]])
    high = np.concatenate([np.cumsum(by_end.max(axis=1)[order][::-1])[::-1], [0]])
    total = np.zeros(len(candidates), np.int64)
    for start in range(0, len(order), STEP):
        read = order[start:start + STEP]
        for d in read:
            total += anchor[d] * columns[d, candidates]
        after = start + len(read)
        least, greatest, wanted = total + low[after], total + high[after], np.zeros(len(total), bool)
        for bottom, top in windows:
            possible = (greatest >= bottom) & (least <= top)
            inside = least[(least >= bottom) & (greatest <= top)]
            if len(inside) >= most:
                possible &= greatest >= np.partition(inside, len(inside) - most)[len(inside) - most]
            wanted |= possible
        if not wanted.all():
            candidates, total = candidates[wanted], total[wanted]
        if not len(candidates):
            break
    return candidates, total


def _pieces(n: int, most: int, least: int) -> int:
    return max(least, -(-n // most))


class Comparison:
    """Anchors and rows dealt to tasks so that each anchor meets each row of its length in one of them."""

    def __init__(self, rows: DataFrame, anchors: DataFrame):
        spark = rows.sparkSession
        # The same number of groups at every size, until a group would no longer fit in a task.
        self.row_groups = _pieces(rows.count(), MOST_ROWS, 4 * spark.sparkContext.defaultParallelism)
        self.anchor_groups = _pieces(anchors.count(), MOST_ANCHORS, 1)
        self.rows = self._dealt(rows, self.row_groups, self.anchor_groups, True)

    @staticmethod
    def _dealt(table: DataFrame, own: int, other: int, is_row: bool) -> DataFrame:
        group = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        names = ("row_group", "anchor_group") if is_row else ("anchor_group", "row_group")
        return table.withColumn("width", F.size("v")).withColumn(names[0], group).withColumn(names[1], every)

    def best(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """For each window of each anchor, rows that hold its ``most`` highest scores in some group, and their scores.

        ``anchors`` have ``windows``, an array of ``slot``, ``bottom`` and ``top``.
        """
        keys = ["width", "row_group", "anchor_group"]
        asked = self._dealt(anchors, self.anchor_groups, self.row_groups, False)
        work = _compare(same_label, most)
        return self.rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
            work, "anchor_id long, slot int, vec_id long, score long")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _compare(same_label: bool, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def work(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        schema = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        labels, label_numbers = np.unique(np.array(rows["label"].to_pylist(), object).astype(str), return_inverse=True)
        number = {label: k for k, label in enumerate(labels)}
        columns, ids = np.ascontiguousarray(_matrix(rows["v"]).T), rows["vec_id"].to_numpy()
        ends = np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1).astype(np.int64)
        own = [np.flatnonzero(label_numbers == k) for k in range(len(labels))]
        others = [np.flatnonzero(label_numbers != k) for k in range(len(labels))]
        everyone, out = np.arange(len(ids)), []
        for anchor_id, label, vector, windows in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
                                                     _matrix(anchors["v"]).astype(np.int64), anchors["windows"].to_pylist()):
            k = number.get(str(label))
            candidates = (own[k] if k is not None else everyone[:0]) if same_label else (others[k] if k is not None else everyone)
            if same_label:
                candidates = candidates[ids[candidates] != anchor_id]
            if not len(candidates) or not windows:
                continue
            found, scores = scan(columns, ends, vector, candidates, np.array([[w["bottom"], w["top"]] for w in windows]), most)
            for w in windows:
                inside = np.flatnonzero((scores >= w["bottom"]) & (scores <= w["top"]))
                inside = inside[np.lexsort((ids[found[inside]], -scores[inside]))][:most]
                out.append((np.full(len(inside), anchor_id), np.full(len(inside), w["slot"], np.int32), ids[found[inside]], scores[inside]))
        if not out:
            return schema.empty_table()
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], schema=schema)

    return work


def highest(found: DataFrame, most: int, rank: str) -> DataFrame:
    """The ``most`` highest scores of each anchor and slot, ties by smaller id, numbered from 1 in ``rank``."""
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn(rank, place).where(F.col(rank) <= most)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, scale: int = 256,
                   least: int = 30, greatest: int = 90) -> DataFrame:
    """Rows of other labels that score ``least`` to ``greatest`` percent of an anchor's positives.

    ``is_anchor`` chooses the anchors by ``vec_id`` or ``label``.  The score of a row is its inner product with the anchor, of
    whole numbers (components times ``scale``, rounded down).  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores.  For each of them up to ``negatives`` rows with another label inside the window come
    back, best first, ties by smaller id: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows with a null id or label, a null or empty vector, or a component that is null, not finite or 2^27 and more when
    scaled take no part.  Vectors of different lengths are not compared.  Rows that repeat a ``vec_id`` count as one, other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = stored(whole_vectors(table, scale), "whole-vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    limits = np.iinfo(np.int64)
    everything = F.array(F.struct(F.lit(0).alias("slot"), F.lit(int(limits.min)).alias("bottom"), F.lit(int(limits.max)).alias("top")))
    comparison = Comparison(rows, anchors)
    near = comparison.best(anchors.withColumn("windows", everything), True, positives)
    near = stored(highest(near, positives, "place").select(
        "anchor_id", F.col("place").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    # Whole numbers n with least * score <= 100 * n <= greatest * score.
    bottom, top = F.expr(f"-((-{least} * positive_score - pmod(-{least} * positive_score, 100)) div 100)"), F.expr(
        f"({greatest} * positive_score - pmod({greatest} * positive_score, 100)) div 100")
    windows = near.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("slot", bottom.alias("bottom"), top.alias("top"))).alias("windows"))
    found = highest(comparison.best(anchors.join(windows, "vec_id"), False, negatives), negatives, "rank")
    return found.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
