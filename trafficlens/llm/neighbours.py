"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Each unit vector is turned by one random rotation and kept as the signs of its coordinates
plus one number, how well the signs represent it. From these an inner product with a query
is estimated with a known error bound, and only vectors whose bound reaches the best ones
found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.common import read_table, stored

BLOCK, QUERY_BLOCK, SPREAD = 16384, 1024, 64
# The error of an estimate goes beyond this many standard deviations, to one side, in 3% of vectors.
DEVIATIONS = 1.9
BLOCK_SCHEMA = "size int, ids binary, vectors binary"


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each one's inner product with its own signs."""
    size = vectors.shape[1]
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(size)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / size**0.5


def estimate(codes: np.ndarray, fits: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of every query with every code, and the bound on each code's error."""
    size = queries.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(size**0.5)
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True) @ rotation(size)).astype(np.float32)
    errors = DEVIATIONS * np.sqrt(np.maximum(1 - fits**2, 0) / max(1, size - 1)) / fits
    return turned @ signs.T / fits.astype(np.float32), errors.astype(np.float32)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest rows of a block for each query: query ids, row ids and cosines."""
    # Of equal vectors only the smallest ids can be among the nearest: k, and one for the query itself.
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    single = np.r_[True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(1)]
    ids, vectors = ids[single], vectors[single]
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(1)]
    place = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    ids, vectors = ids[place <= k], vectors[place <= k]
    guesses, errors = estimate(*encode(vectors), queries)
    # The exact cosines of the k + 1 best guesses set the bar that the others' bounds must reach.
    best = np.argpartition(-guesses, min(k, len(ids) - 1), axis=1)[:, : k + 1]
    norms, query_norms = lengths(vectors), lengths(queries)
    found = []
    for i, query in enumerate(queries):
        # Row by row in double precision: equal vectors get equal cosines wherever they stand.
        exact = np.einsum("ij,j->i", vectors[best[i]], query) / (norms[best[i]] * query_norms[i])
        reach = guesses[i] + errors >= (exact.min() - 1e-6 if len(ids) > k else -np.inf)
        reach[best[i]] = True
        v = np.flatnonzero(reach)
        score = np.einsum("ij,j->i", vectors[v], query) / (norms[v] * query_norms[i])
        top = np.flatnonzero((score >= exact.min()) & (ids[v] != query_ids[i]))
        found.append((np.full(len(top), i), v[top], score[top]))
    q, v, score = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return query_ids[q[top]], ids[v[top]], score[top]


def _blocks(df: DataFrame, rows: int) -> DataFrame:
    """Usable vectors of ``id`` and ``vector``, packed by size into blocks of up to ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(size), strict=True)
            data = [[size], [np.array(ids, np.int64).tobytes()], [np.array(vectors, np.float64).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(data, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["size", "ids", "vectors"])

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values
                if key is None or values is None or values.null_count or not len(values):
                    continue
                values = values.to_numpy().astype(np.float64)
                if np.isfinite(values).all() and values.any():
                    held.setdefault(len(values), []).append((key, values))
                    if len(held[len(values)]) == rows:
                        yield block(len(values))
        for size in list(held):
            yield block(size)

    return df.mapInArrow(run, BLOCK_SCHEMA)


def nearest(df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``df`` nearest to each query row, other than itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine; ties go to the smaller
    id. Vectors that are null, empty, zero or hold null or non-finite parts take no part, and
    vectors are only compared with others of their size. Equal rows count once.
    """

    def pick(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))

    # Queries are few beside the rows searched: they are packed and meet every block.
    asked = pick(queries)
    tasks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = stored(_blocks(asked.repartition(tasks, "id"), QUERY_BLOCK), "queries")
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("lot"))
    blocks = _blocks(pick(df), BLOCK).withColumn("lot", F.pmod(F.xxhash64("ids"), F.lit(SPREAD)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, vectors, query_ids, asked = (batch.column(i)[row].as_py() for i in range(5))
                arrays = search_block(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size), np.frombuffer(query_ids, np.int64), np.frombuffer(asked).reshape(-1, size), k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["query_id", "vec_id", "score"])

    # Every lot holds all queries, so a broadcast would bring many times their size through the driver.
    met = blocks.join(asked.hint("merge"), ["size", "lot"]).select("size", "ids", "vectors", "query_ids", "queries")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
