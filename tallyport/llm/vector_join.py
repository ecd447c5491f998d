"""All vectors within a cosine similarity of each other, by an epsilon grid order join.

Vectors of length one are rotated onto their principal axes and sorted by the cells of a grid on the
leading ones, whose cells are as wide as the greatest distance of a link. Blocks of consecutive
vectors then cover small boxes. The sequence is joined with itself by intervals: a pair of intervals
whose boxes lie farther apart than a link reaches is dropped with everything in it, first as pairs of
blocks, then of the leaves inside a pair of blocks.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.components import connected_components
from tallyport.llm.scratch import stored

#: Leading axes that the grid has cells on, and vectors in a block and in a leaf, the smallest interval.
AXES, BLOCK, LEAF = 4, 1024, 128
#: Boxes may be this much farther apart (in squared distance) before they count as too far.
SLACK = 1e-6
BLOCKS = ("block long, ids binary, weights binary, vectors binary, leaves binary, low array<double>, high array<double>")


def unit(column: pa.Array, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _moments(batches, size: int):
    total = np.zeros((size, size))
    for batch in batches:
        rows = unit(batch.column(0), size)
        total += rows.T @ rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "moment"])


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes (columns) by falling share of the vectors' squares; size squared sums reach the driver."""
    sums = (vectors.select("vector").mapInArrow(partial(_moments, size=size), "cell long, moment double")
            .groupBy("cell").agg(F.sum("moment").alias("moment")).collect())
    moments = np.zeros(size * size)
    for row in sums:
        moments[row.cell] = row.moment
    _, axes = np.linalg.eigh(moments.reshape(size, size))
    return np.ascontiguousarray(axes[:, ::-1])


def _cells(batches, axes: np.ndarray, width: float):
    for batch in batches:
        rows = unit(batch.column("vector"), len(axes)) @ axes[:, :AXES]
        cells = np.floor(rows / width).astype(np.int32)
        packed = pa.array([r.tobytes() for r in batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                           .astype("<f4").reshape(-1, len(axes))], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("weight"), packed, *[pa.array(np.ascontiguousarray(cells[:, k]))
                                                                     for k in range(cells.shape[1])]],
            names=["node", "weight", "packed", *[f"c{k}" for k in range(cells.shape[1])]])


def _blocks(batches, axes: np.ndarray):
    """Sorted vectors in blocks with the boxes, on all axes, of each block and of the leaves in it."""
    number, partition, held = 0, TaskContext.get().partitionId(), []

    def block(rows: pa.Table) -> pa.RecordBatch:
        vectors = np.frombuffer(b"".join(rows["packed"].to_pylist()), "<f4").reshape(-1, len(axes))
        turned, cuts = scaled(vectors) @ axes, np.arange(0, len(vectors), LEAF)
        boxes = np.stack([np.minimum.reduceat(turned, cuts), np.maximum.reduceat(turned, cuts)])
        doubles = lambda x: pa.array([x], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays(
            [pa.array([(partition << 32) + number]), pa.array([rows["node"].to_numpy().astype("<i8").tobytes()]),
             pa.array([rows["weight"].to_numpy().astype("<i8").tobytes()]), pa.array([vectors.tobytes()]),
             pa.array([boxes.astype("<f8").tobytes()]), doubles(turned.min(axis=0)), doubles(turned.max(axis=0))],
            names=["block", "ids", "weights", "vectors", "leaves", "low", "high"])

    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        rows = pa.concat_tables(held)
        while rows.num_rows >= BLOCK:
            yield block(rows.slice(0, BLOCK))
            number, rows = number + 1, rows.slice(BLOCK)
        held = [rows]
    if held and held[0].num_rows:
        yield block(held[0])


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Single-precision vectors at length one, in double precision, in which their squares cannot overflow."""
    rows = vectors.astype(np.float64)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


class Block:
    """One side of a pair of blocks."""

    def __init__(self, ids: bytes, weights: bytes, vectors: bytes, leaves: bytes, size: int):
        self.ids, self.weights = np.frombuffer(ids, "<i8"), np.frombuffer(weights, "<i8")
        self.rows = scaled(np.frombuffer(vectors, "<f4").reshape(-1, size))
        self.single = self.rows.astype(np.float32)
        self.low, self.high = np.frombuffer(leaves, "<f8").reshape(2, -1, size)


def linked(a: Block, b: Block, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(rows of a, rows of b) of all links.

    Leaves whose boxes are too far apart are not compared. The others are multiplied in single precision
    first; what could be a link within its rounding error is then decided in double precision.
    """
    size = a.rows.shape[1]
    possible = np.float32(cosine - (size + 8) * 2.0 ** -22)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for leaf in range(len(a.low)):
        gaps = np.maximum(np.maximum(a.low[leaf] - b.high, b.low - a.high[leaf]), 0)
        close = np.einsum("ij,ij->i", gaps, gaps) <= 2 - 2 * cosine + SLACK
        if not close.any():
            continue
        here, there = slice(leaf * LEAF, (leaf + 1) * LEAF), np.arange(len(b.rows))
        others = b.single
        if not close.all():
            there = there[np.repeat(close, LEAF)[:len(there)]]
            others = others[there]
        maybe = a.single[here] @ others.T >= possible
        if maybe.any():
            there = there[maybe.any(axis=0)]
            i, j = np.nonzero(a.rows[here] @ b.rows[there].T >= cosine)
            found.append((i + here.start, there[j]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _links(batches, size: int, cosine: float):
    """Per vector of a block pair: how many it is linked with there, and the least it is connected to."""
    parts, last, a = ("ids", "weights", "vectors", "leaves"), None, None
    for batch in batches:
        for k in range(batch.num_rows):
            side = lambda s: Block(*(batch.column(f"{part}_{s}")[k].as_py() for part in parts), size)
            first, second = batch.column("a")[k].as_py(), batch.column("b")[k].as_py()
            if first != last:  # a block comes with many others in turn
                last, a = first, side("a")
            b = a if first == second else side("b")
            i, j = linked(a, b, cosine)
            if first == second:
                i, j = i[i != j], j[i != j]
                ids, counts = a.ids, np.bincount(i, a.weights[j], len(a.ids))
            else:
                ids = np.concatenate([a.ids, b.ids])
                counts = np.concatenate([np.bincount(i, b.weights[j], len(a.ids)), np.bincount(j, a.weights[i], len(b.ids))])
                j = j + len(a.ids)
            least = ids.copy()
            while len(i):
                before = least.copy()
                np.minimum.at(least, i, least[j])
                np.minimum.at(least, j, least[i])
                if (before == least).all():
                    break
            hit = counts > 0
            if hit.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(least[hit]), pa.array(counts[hit].astype(np.int64))],
                                                 names=["node", "least", "n_links"])


def block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Every pair of blocks, and of a block with itself, whose boxes are near; each pair once.

    Each task reads two parts of the stored blocks and pairs them, so that no block is shuffled or
    written again, however many others it is near to.
    """
    sides = [blocks.select(*[F.col(c).alias(f"{c}_{s}") for c in ("ids", "weights", "vectors", "leaves", "low", "high")],
                           F.col("block").alias(s)) for s in "ab"]
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    # In the order of a one-to-one hash, every two parts of the table share their pairs evenly between both tasks.
    once = F.xxhash64("a") <= F.xxhash64("b")
    return sides[0].join(sides[1].hint("shuffle_replicate_nl"), once & (distance <= reach)).drop("low_a", "high_a", "low_b", "high_b")


def linked_vectors(sound: DataFrame, size: int, cosine: float) -> DataFrame:
    """(id, n_links, component) of the vectors of one ``size`` that are linked; ``sound`` has id and vector."""
    reach = 2 - 2 * cosine + SLACK
    groups = stored(sound.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight")))
    axes = principal_axes(groups, size)
    grid = [f"c{k}" for k in range(min(AXES, size))]
    celled = groups.mapInArrow(partial(_cells, axes=axes, width=reach ** 0.5),
                               "node long, weight long, packed binary, " + ", ".join(f"{c} int" for c in grid))
    blocks = stored(celled.repartitionByRange(*grid, "node").sortWithinPartitions(*grid, "node")
                    .mapInArrow(partial(_blocks, axes=axes), BLOCKS))
    found = stored(block_pairs(blocks, reach).mapInArrow(partial(_links, size=size, cosine=cosine),
                                                         "node long, least long, n_links long"))
    groups_of = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    copies = sound.join(groups.where("weight > 1").select("vector", "node", "weight"), "vector").select("id", "node", "weight")
    linked_to = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (sound.select("id").join(copies, "id", "left").withColumn("node", F.coalesce("node", "id"))
            .join(linked_to, "node", "left").join(groups_of, "node", "left")
            .select("id", (F.coalesce("n_links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "node").alias("component")))


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.95) -> DataFrame:
    """Links between vectors of at least ``cosine``: (id_col, n_links, component_id, kept) per row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable over links, ``kept`` marks the row that has it. Vectors that are null, empty or zero or
    hold a null or non-finite component are linked with nothing. Vectors of different lengths are not
    comparable; each length is joined by itself. Ids must be unique; other columns are not read.

    Equal vectors are compared once, weighted by their number. A pair of blocks returns a row per
    vector, never per link, so a dense group costs arithmetic but no rows.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = [row.size for row in sound.select(F.size("vector").alias("size")).distinct().collect()]  # one per model
    linked = [linked_vectors(sound.where(F.size("vector") == size), size, cosine) for size in sorted(sizes)]
    found = reduce(DataFrame.union, linked) if linked else rows.sparkSession.createDataFrame([], "id long, n_links long, component long")
    return (rows.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between all embeddings of cosine 0.95 or more, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
