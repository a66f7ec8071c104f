"""Nearest vectors by cosine, searched on one-bit codes and confirmed on the vectors themselves.

Vectors are turned by a random rotation and keep the sign of each coordinate: one bit instead of
32.  With one correction number per vector, the bits give an unbiased estimate of the cosine with
any query and a bound on its error.  Only vectors that may be among the nearest by that bound are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.staging import stage

#: Vectors and queries that meet in one task.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 15, 1 << 12
#: Standard errors of the estimate within which a vector is compared in full.
ERRORS = 3.0
_QUERIES_AT_ONCE = 64


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    """The random rotation that all vectors of ``size`` coordinates share."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def vector_codes(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id``, ``embedding``, its packed bits and the bits' cosine with the rotated vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = _matrix(batch.column("embedding"), size) @ rotation(size)
            rotated /= np.linalg.norm(rotated, axis=1, keepdims=True)
            bits = [x.tobytes() for x in np.packbits(rotated > 0, axis=1)]
            fit = np.abs(rotated).sum(axis=1) / size**0.5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bits, pa.binary()), pa.array(fit)],
                [*batch.schema.names, "bits", "fit"],
            )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, embedding {kind}, bits binary, fit double")


def search_block(vectors: pa.Table, queries: pa.Table, size: int, nearest: int) -> pa.Table:
    """The ``nearest`` of ``vectors`` to each of ``queries``, never the query itself."""
    ids, full = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"], size)
    bits = np.frombuffer(b"".join(vectors["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    fit = vectors["fit"].to_numpy()
    signs /= (fit * size**0.5)[:, None].astype(np.float32)
    error = (ERRORS * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / max(size - 1, 1) ** 0.5).astype(np.float32)
    lengths = np.sqrt((full * full).sum(axis=1))
    wanted, own = _matrix(queries["embedding"], size), queries["vec_id"].to_numpy()
    found: list[tuple[int, int, float]] = []

    def scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (full[rows] * query).sum(axis=1) / (lengths[rows] * np.sqrt((query * query).sum()))

    for low in range(0, len(own), _QUERIES_AT_ONCE):
        chunk = wanted[low : low + _QUERIES_AT_ONCE]
        turned = chunk @ rotation(size) / np.linalg.norm(chunk, axis=1, keepdims=True)
        for i, guess in enumerate(turned.astype(np.float32) @ signs.T):
            guess[ids == own[low + i]] = -np.inf
            best = np.argpartition(-guess, min(nearest, len(ids)) - 1)[:nearest]
            sure = np.where(np.isfinite(guess[best]), scores(best, chunk[i]), -np.inf).min()
            rows = np.flatnonzero((guess + error >= sure - 1e-6) & np.isfinite(guess))
            score = scores(rows, chunk[i])
            top = np.lexsort((ids[rows], -score))[:nearest]
            found += [(own[low + i], ids[rows[j]], score[j]) for j in top]
    columns = list(zip(*found)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(x, t) for x, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest vectors by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; rows that fulfil the SQL condition ``is_query``
    are searched against all others.  Ties go to the smaller ``vec_id``.  Vectors that are null or
    zero, hold null or non-finite numbers, or differ in length from most take no part, nor do
    rows with a null ``vec_id``.  Vectors and queries are dealt into blocks, and each pair of blocks
    is searched in a task of its own.
    """
    plain = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding").where(plain & some & F.col("vec_id").isNotNull())
    common = usable.groupBy(F.size("embedding").alias("size")).count()
    size = common.orderBy(F.desc("count"), "size").first()
    size = size["size"] if size else 1
    coded = stage(vector_codes(usable.where(F.size("embedding") == size), size), "vector-codes")
    queries = coded.where(is_query).select("vec_id", "embedding")
    counts = coded.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    blocks = -(-max(counts[0], 1) // VECTORS_PER_BLOCK), -(-max(counts[1], 1) // QUERIES_PER_BLOCK)

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            right = right.slice(0, 0)
        return search_block(left, right, size, nearest)

    found = (
        dealt(coded, "block", blocks[0], "part", blocks[1])
        .groupBy("block", "part")
        .cogroup(dealt(queries, "part", blocks[1], "block", blocks[0]).groupBy("block", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
