"""Near-duplicate embeddings by an epsilon grid order join.

Equal vectors become one point.  Points are sorted by the cells of a grid on their leading principal dimensions, and the
sequence is cut in intervals.  Each pair of intervals is joined in one task by halving them again and again; parts that lie
further apart than the wanted distance are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components
from .simhash import lowest_reached

# Leading dimensions whose cells order the points, and those whose gaps bound distances.
ORDERED, DIMENSIONS = 6, 16
# Points kept and shipped together.
BLOCK = 128
# Parts up to this many points are compared directly.
LEAF = 256
# Blocks in an interval at most.  Below that, the points of a label are cut in this many intervals.
MOST_BLOCKS, INTERVALS = 256, 4
# Rows that the principal dimensions are fitted on.  They only steer what can be skipped, not what is found.
FITTED = 10_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows that are zero or hold a non-finite component become zero."""
    vectors = vectors.astype(np.float64)
    with np.errstate(all="ignore"):
        scale = np.abs(vectors).max(axis=1, keepdims=True)
        vectors = vectors / scale
        out = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    out[~np.isfinite(out).all(axis=1)] = 0.0
    return out


def principal_dimensions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Orthonormal columns along which ``vectors`` vary most."""
    middle = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(middle.T @ middle)[1][:, ::-1][:, :count]


class Links:
    """Links found among the points of one task: how many vectors each point links to, and which points hang together."""

    def __init__(self, units: np.ndarray, places: np.ndarray, sizes: np.ndarray, least: float):
        self.units, self.places, self.sizes, self.least = units, places, sizes, least
        self.reach = 2 - 2 * least + 1e-9
        self.counts, self.root = np.zeros(len(units), np.int64), np.arange(len(units))

    def join(self, a: slice, b: slice) -> None:
        """Link the points of two parts of the sequence, which are equal or apart."""
        pa, pb = self.places[a], self.places[b]
        gap = np.maximum(np.maximum(pa.min(axis=0) - pb.max(axis=0), pb.min(axis=0) - pa.max(axis=0)), 0)
        if (gap * gap).sum() > self.reach:
            return
        if max(len(pa), len(pb)) <= LEAF:
            self._compare(a, b)
            return
        if a == b:
            middle = a.start + len(pa) // 2
            left, right = slice(a.start, middle), slice(middle, a.stop)
            for one, two in ((left, left), (left, right), (right, right)):
                self.join(one, two)
            return
        if len(pa) < len(pb):
            a, b = b, a
        middle = (a.start + a.stop) // 2
        self.join(slice(a.start, middle), b)
        self.join(slice(middle, a.stop), b)

    def _compare(self, a: slice, b: slice) -> None:
        near = self.units[a] @ self.units[b].T >= self.least
        if a == b:
            near |= near.T  # rounding may differ between the halves
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.counts[a] += near @ self.sizes[b]
        if a != b:
            self.counts[b] += near.T @ self.sizes[a]
            near = np.block([[np.zeros((near.shape[0],) * 2, bool), near], [near.T, np.zeros((near.shape[1],) * 2, bool)]])
        nodes = np.arange(a.start, a.stop) if a == b else np.concatenate([np.arange(a.start, a.stop), np.arange(b.start, b.stop)])
        hit = np.flatnonzero(near.any(axis=0))
        for one, two in zip(nodes[hit], nodes[hit][lowest_reached(near[np.ix_(hit, hit)])]):
            one, two = self.find(one), self.find(two)
            self.root[max(one, two)] = min(one, two)

    def find(self, node: int) -> int:
        while self.root[node] != node:
            self.root[node] = node = self.root[self.root[node]]
        return node


def grid_blocks(points: DataFrame, width: int, axes: np.ndarray, reach: float) -> DataFrame:
    """Points with vectors of one length, in blocks along the grid order of their label, each with its bounds."""
    names = [f"c{k}" for k in range(min(ORDERED, axes.shape[1]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit(batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width))
            cells = np.floor(vectors @ axes[:, :len(names)] / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), *map(pa.array, cells.T),
                                              pa.array([v.tobytes() for v in vectors], pa.binary())], ["point", "label", "n", *names, "unit"])

    schema = pa.schema([("block", pa.int64()), ("label", pa.string()), *((k, pa.list_(pa.float64())) for k in ("low", "high")),
                        *((k, pa.binary()) for k in ("ids", "sizes", "units"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, left = TaskContext.get().partitionId(), 0, None

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal made
            made += 1
            units = b"".join(table["unit"].to_pylist())
            places = np.frombuffer(units).reshape(-1, width) @ axes
            return pa.RecordBatch.from_pylist([{
                "block": (part << 32) + made, "label": table["label"][0].as_py(), "low": places.min(axis=0).tolist(),
                "high": places.max(axis=0).tolist(), "ids": table["point"].to_numpy().tobytes(),
                "sizes": table["n"].to_numpy().tobytes(), "units": units}], schema)

        for batch in batches:
            table = pa.Table.from_batches([batch] if left is None else [*left.to_batches(), batch])
            labels = table["label"].to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
            left = None
            for k, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
                while end - start > BLOCK or (end > start and k < len(starts) - 2):
                    upto = min(end, start + BLOCK)
                    yield block(table.slice(start, upto - start))
                    start = upto
                if end > start:
                    left = table.slice(start, end - start)
        if left is not None and left.num_rows:
            yield block(left)

    placed = points.select("point", "label", "n", "embedding").mapInArrow(
        place, f"point long, label string, n long, {', '.join(f'{n} int' for n in names)}, unit binary")
    ordered = stored(placed, "placed-vectors").repartitionByRange("label", *names, "point").sortWithinPartitions("label", *names, "point")
    return stored(ordered.mapInArrow(
        cut, "block long, label string, low array<double>, high array<double>, ids binary, sizes binary, units binary"), "vector-blocks")


def interval_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Every block once for each pair of intervals that its interval is in: ``label``, ``i``, ``j`` and the block.

    Pairs of intervals further apart than ``reach`` are left out.  The number of intervals of a label stays the same until
    they would hold too much for one task, so each vector is shipped a few times only.
    """
    by_label = Window.partitionBy("label")
    of_label = F.count(F.lit(1)).over(by_label)
    many = F.greatest(F.least(F.lit(INTERVALS), of_label), F.ceil(of_label / MOST_BLOCKS))
    place = F.floor((F.row_number().over(by_label.orderBy("block")) - 1) * many / of_label).cast("int")
    known = blocks.select("block", "label", "low", "high").withColumn("q", place)
    dimensions = range(len(blocks.select("low").first()[0]))
    bounds = known.groupBy("label", "q").agg(F.array(*[F.min(F.col("low")[k]) for k in dimensions]).alias("low"),
                                             F.array(*[F.max(F.col("high")[k]) for k in dimensions]).alias("high"))
    one, two = (bounds.select("label", *[F.col(c).alias(f"{c}_{side}") for c in ("q", "low", "high")]) for side in "ij")
    gap = F.expr("""aggregate(transform(sequence(0, size(low_i) - 1), k -> greatest(low_i[k] - high_j[k], low_j[k] - high_i[k], 0D)),
                              0D, (total, g) -> total + g * g)""")
    pairs = one.join(two, "label").where("q_i <= q_j").where(gap <= reach * reach)
    pairs = pairs.select("label", F.col("q_i").alias("i"), F.col("q_j").alias("j"),
                         F.explode(F.array_distinct(F.array("q_i", "q_j"))).alias("q"))
    shipped = known.select("block", "label", "q").join(pairs, ["label", "q"]).select("block", "q", "i", "j")
    return blocks.select("block", "label", "ids", "sizes", "units").join(shipped, "block")


def point_links(points: DataFrame, width: int, least: float) -> DataFrame:
    """``point``, ``n_links`` and ``linked_to`` for the points with vectors of length ``width`` that have links."""
    own = points.where(F.size("embedding") == width)
    sample = own.orderBy(F.xxhash64("point"), "point").limit(FITTED).select("embedding").toPandas()["embedding"]
    axes = principal_dimensions(unit(np.stack(sample.to_list())), min(DIMENSIONS, width))
    reach = float(np.sqrt(2 - 2 * least)) + 1e-9

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("q", "ascending"), ("block", "ascending")])
        ids, sizes, units = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("ids", np.int64), ("sizes", np.int64), ("units", float)))
        units = units.reshape(len(ids), width)
        links = Links(units, units @ axes, sizes, least)
        first = sum(len(x) // 8 for x, q, i in zip(table["ids"].to_pylist(), table["q"].to_pylist(), table["i"].to_pylist()) if q == i)
        links.join(slice(0, first), slice(first, len(ids)) if first < len(ids) else slice(0, first))
        hit = np.flatnonzero(links.counts)
        return pa.table({"point": ids[hit], "n_links": links.counts[hit], "linked_to": ids[[links.find(k) for k in hit]] if len(hit) else ids[:0]})

    return interval_pairs(grid_blocks(own, width, axes, reach), reach).groupBy("label", "i", "j").applyInArrow(
        work, "point long, n_links long, linked_to long")


def near_duplicate_vectors(table: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors link when their labels are equal and not null, their lengths are equal and their cosine in double precision is
    at least ``least``.  ``n_links`` counts the others linked directly; ``component_id`` is the smallest ``vec_id`` reachable; a
    vector is kept when that is its own.  Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing.  Labels may have any type.  Rows that repeat a ``vec_id`` count as one vector, other columns are ignored and an
    empty table gives an empty result.
    """
    vector = F.struct(F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = stored(table.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("v")).select("vec_id", "v.*"), "vectors")
    largest = F.array_max(F.transform("embedding", F.abs))  # not a number counts as larger than infinity
    usable = rows.where("vec_id is not null and label is not null and not exists(embedding, x -> x is null)").where(
        (largest > 0) & (largest < float("inf")))
    points = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("n")), "points")
    widths = [r[0] for r in points.select(F.size("embedding")).distinct().collect()]
    if not widths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    met = stored(reduce(DataFrame.unionByName, [point_links(points, width, least) for width in widths]), "vector-links")
    groups = connected_components(met.select(F.col("point").alias("a"), F.col("linked_to").alias("b")))
    found = points.join(met.groupBy("point").agg(F.sum("n_links").alias("n_links")), "point", "left").join(
        groups.withColumnRenamed("node", "point"), "point", "left")
    # Vectors equal to others link with them, too.
    found = found.select("label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                         F.coalesce("component", "point").alias("component"))
    out = rows.join(found, ["label", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      component.eqNullSafe(F.col("vec_id")).alias("kept"))
