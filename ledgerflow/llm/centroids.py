"""Cluster vectors around centroids, with squared distances looked up in small tables.

Components become integers, of which a block of vectors holds few different ones. Each
round tabulates, for every dimension, the squared difference between each value that occurs
and each centroid. A distance is then the sum of one table entry per dimension.
All arithmetic is on integers, so results don't depend on how the rows are split.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import staged

#: Vectors in a block; the place of a value among those that occur then fits 16 bits.
BLOCK_VECTORS = 4096
#: Components beyond this size count as this large, so that squared distances fit 64 bits.
LARGEST = 1 << 27

BLOCKS = "ids array<long>, codes binary, occurring binary, sizes array<int>, first array<struct<place: string, vector: array<long>>>"
_FIRST = pa.list_(pa.struct([("place", pa.string()), ("vector", pa.list_(pa.int64()))]))


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows with `dimensions` finite components, and floor(scale * component) of each."""
    right_length = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    flat = pc.list_flatten(column.filter(right_length)).cast(pa.float64()).to_numpy(zero_copy_only=False)
    vectors = flat.reshape(-1, dimensions)
    finite = np.isfinite(vectors).all(axis=1)
    rows = np.flatnonzero(right_length.to_numpy(zero_copy_only=False))[finite]
    return rows, np.clip(np.floor(vectors[finite] * scale), -LARGEST, LARGEST).astype(np.int64)


def _place(vec_id: int | None, seed: int) -> str:
    """Position of a vector in the random order that picks the first centroids; those without an id come last."""
    return "~" if vec_id is None else hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest()


def _block(ids: list, vectors: np.ndarray, clusters: int, seed: int) -> dict:
    """A row of `BLOCKS`: the values that occur in each dimension, and each component as a position among them."""
    occurring, codes = zip(*(np.unique(column, return_inverse=True) for column in vectors.T), strict=True)
    first = heapq.nsmallest(clusters, ((_place(i, seed), v) for i, v in zip(ids, vectors.tolist(), strict=True)))
    return {
        "ids": ids,
        "codes": np.array(codes, np.uint16).tobytes(),
        "occurring": np.concatenate(occurring).tobytes(),
        "sizes": [len(values) for values in occurring],
        "first": [{"place": place, "vector": vector} for place, vector in first],
    }


def _in_blocks(vectors: DataFrame, clusters: int, dimensions: int, scale: int, seed: int) -> DataFrame:
    """Rows (vec_id, vector) as blocks of whole vectors."""
    schema = pa.schema([
        ("ids", pa.list_(pa.int64())), ("codes", pa.binary()), ("occurring", pa.binary()), ("sizes", pa.list_(pa.int32())), ("first", _FIRST),
    ])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch["vector"], dimensions, scale)
            ids = batch["vec_id"].take(pa.array(rows)).to_pylist()
            for begin in range(0, len(rows), BLOCK_VECTORS):
                part = slice(begin, begin + BLOCK_VECTORS)
                yield pa.RecordBatch.from_pylist([_block(ids[part], values[part], clusters, seed)], schema)

    return vectors.mapInArrow(encoded, BLOCKS)


class Block:
    """The vectors of one row of `BLOCKS`."""

    def __init__(self, codes: bytes, occurring: bytes, sizes: list[int]):
        self.codes = np.frombuffer(codes, np.uint16).reshape(len(sizes), -1)
        self.occurring = np.split(np.frombuffer(occurring, np.int64), np.cumsum(sizes)[:-1])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smallest on ties, and its squared distance, for each vector."""
        distances = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for values, codes, centre in zip(self.occurring, self.codes, centroids.T, strict=True):
            table = (values[:, None] - centre) ** 2
            distances += table[codes]
        numbers = distances.argmin(axis=1)
        return numbers, distances[np.arange(len(numbers)), numbers]

    def sums(self, numbers: np.ndarray, clusters: int) -> np.ndarray:
        """Sum of the vectors of each cluster: how often each value occurs there, times the value."""
        columns = []
        for values, codes in zip(self.occurring, self.codes, strict=True):
            often = np.bincount(numbers * len(values) + codes, minlength=clusters * len(values))
            columns.append(often.reshape(clusters, -1) @ values)
        return np.array(columns).T


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.Array | None]]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            block = Block(*(one[name][0].as_py() for name in ("codes", "occurring", "sizes")))
            yield block, one["ids"].flatten() if "ids" in batch.schema.names else None


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floored mean of its vectors; one without vectors stays.

    Every task sends one row per cluster, and the driver gets one row per cluster.
    """
    clusters, dimensions = centroids.shape
    names = ["cluster", "members", *[f"sum_{d}" for d in range(dimensions)]]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dimensions), np.int64)
        for block, _ in _read(batches):
            numbers, _ = block.nearest(centroids)
            members += np.bincount(numbers, minlength=clusters)
            sums += block.sums(numbers, clusters)
        columns = [np.arange(clusters), members, *sums.T]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    partial = blocks.select("codes", "occurring", "sizes").mapInArrow(summed, ", ".join(f"{n} long" for n in names))
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect():
        if row["members"]:
            moved[row["cluster"]] = [total // row["members"] for total in row[2:]]
    return moved


def cluster(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of `clusters` centroids after `rounds` rounds of moving them.

    Returns the members (vec_id, cluster, distance) and the centroids (cluster, centroid,
    cluster_inertia, inertia): squared distances, and their sums over the cluster and over all.

    A component x counts as floor(scale * x). Null vectors, those of another length, and those with a
    null or non-finite component are left out. Repeated rows each count, and rows
    without an id are clustered but never chosen as a first centroid while others are left. The first centroids are
    the vectors that come first in an order drawn from `seed` and the ids; if there are
    fewer vectors than clusters, each becomes one. On equal distance the smaller cluster number wins. An empty
    table gives no members and no centroids. Sums beyond 64 bits are given as the largest such number.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    blocks = staged(_in_blocks(source, clusters, dimensions, scale, seed), "vector-blocks")
    first = blocks.select(F.explode("first").alias("f")).select("f.*").orderBy("place", "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(blocks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _read(batches):
            numbers, distances = block.nearest(centroids)
            columns = [ids, pa.array(numbers.astype(np.int32)), pa.array(distances)]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    members = staged(
        blocks.select("ids", "codes", "occurring", "sizes").mapInArrow(assigned, "vec_id long, cluster int, distance long"),
        "cluster-members",
    )
    inertia = {r[0]: int(r[1]) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)"))).collect()}
    most = 2**63 - 1
    rows = [
        (number, centre, min(inertia.get(number, 0), most), min(sum(inertia.values()), most))
        for number, centre in enumerate(centroids.tolist())
    ]
    return members, spark.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
