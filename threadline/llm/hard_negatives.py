"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Vectors are turned into whole numbers, so every score is an exact inner product and a rerun or
another block size gives the same answer.  Anchors and candidates are dealt into blocks, and each
pair of blocks is a tile whose scores come from one matrix product by Strassen's recursion.  Tiles
keep only their own best rows, which are merged afterwards: first for the positives of each anchor,
then for the window of scores that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.staging import stage

#: Candidates and anchors that meet in one task, and anchors whose scores are held at a time.
CANDIDATES_PER_BLOCK, ANCHORS_PER_BLOCK, ANCHORS_AT_ONCE = 1 << 15, 1 << 14, 64
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32
#: Scores stay below two to the power of this, so that comparing their multiples can't overflow.
SCORE_BITS = 55
_NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two matrices of 64-bit integers, by seven products of their quarters.

    Odd sides are padded with zeros.  Sums that pass 64 bits on the way wrap around and cancel, so
    the result is right whenever it fits.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _direct_product(a, b)
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    both = product(a11 + a22, b11 + b22)
    low_left = product(a21 + a22, b11)
    high_right = product(a11, b12 - b22)
    low_right = product(a22, b21 - b11)
    high_left = product(a11 + a12, b22)
    out = np.empty((2 * n, 2 * m), np.int64)
    out[:n, :m] = both + low_right - high_left + product(a12 - a22, b21 + b22)
    out[:n, m:] = high_right + high_left
    out[n:, :m] = low_left + low_right
    out[n:, m:] = both - low_left + high_right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, in floating point where every sum is a whole number that it holds exactly."""
    if a.size and b.size:
        largest = max(int(a.max()), -int(a.min())) * max(int(b.max()), -int(b.min())) * a.shape[1]
        if largest < 1 << 53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def best_of_rows(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest scores of each row; ties go to the first column."""
    count = min(count, scores.shape[1])
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = np.partition(scores, -count, axis=1)[:, -count]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


class _Rows:
    """Rows of a block in order of ``vec_id``, each id once, with their vectors as whole numbers."""

    def __init__(self, table: pa.Table, size: int, scale: int):
        self.ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        self.table = table.take(pa.array(first))
        self.labels = self.table["label"].to_numpy()
        flat = pc.list_flatten(self.table["embedding"].combine_chunks())
        values = flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        self.vectors = np.floor(values * scale).astype(np.int64)


def _tiles(
    candidates: DataFrame, anchors: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``work`` applied to every pair of a block of candidates and a block of anchors."""
    sizes = (candidates.count(), CANDIDATES_PER_BLOCK), (anchors.count(), ANCHORS_PER_BLOCK)
    blocks, parts = (max(1, -(-rows // room)) for rows, room in sizes)

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count))).withColumn(other, everywhere)

    return (
        dealt(candidates, "block", blocks, "part", parts)
        .groupBy("block", "part")
        .cogroup(dealt(anchors, "part", parts, "block", blocks).groupBy("block", "part"))
        .applyInArrow(work, schema)
    )


def _merged(found: DataFrame, keys: list[str], item: str, score: str, count: int) -> DataFrame:
    """The best ``count`` of the rows that the tiles found for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The best negatives of each anchor and positive whose scores lie in the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; rows that fulfil the SQL condition
    ``is_anchor`` are anchors.  A component x counts as floor(``scale`` * x), and a score is the
    inner product with the anchor.  An anchor's positives are the ``positives`` rows of its own
    label with the highest scores, itself left out; their negatives are rows of other labels that
    score from ``least_percent`` to ``most_percent`` of the positive's score.  Ties go to the
    smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, with a null or non-finite component, or with another
    length than most take no part; nor do those with a component so large (over 740,000 for 64
    components at the usual scale) that scores could pass 64 bits.  Copies of a row count once.
    """
    plain = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").dropna().where(plain)
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    limit = (2.0**SCORE_BITS / max(size, 1)) ** 0.5 / scale
    small = F.forall("embedding", lambda x: F.abs(x) < limit)
    usable = stage(usable.where((F.size("embedding") == size) & small), "labelled-vectors")
    anchors = usable.where(is_anchor)

    def scored(candidates: pa.Table, anchors: pa.Table):
        """Runs of anchors with their scores and whether labels agree."""
        if not candidates.num_rows or not anchors.num_rows:
            return
        rows, wanted = _Rows(candidates, size, scale), _Rows(anchors, size, scale)
        across = np.ascontiguousarray(rows.vectors.T)
        for low in range(0, len(wanted.ids), ANCHORS_AT_ONCE):
            run = slice(low, low + ANCHORS_AT_ONCE)
            same = wanted.labels[run, None] == rows.labels
            yield rows.ids, wanted.ids[run], wanted.table.slice(low, ANCHORS_AT_ONCE), product(wanted.vectors[run], across), same

    def find_positives(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        for ids, own, _, scores, same in scored(candidates, anchors):
            others = same & (own[:, None] != ids)
            row, column = best_of_rows(np.where(others, scores, _NONE), positives)
            found.append(np.stack([own[row], ids[column], scores[row, column]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        for ids, own, table, scores, same in scored(candidates, anchors):
            lists = table["positives"].combine_chunks()
            owner, pairs = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
            named, reached = (pairs.field(i).to_numpy() for i in (1, 2))
            for place in range(positives):
                at = np.searchsorted(owner, np.arange(len(own))) + place
                at = at[(at < len(owner)) & (owner[np.minimum(at, len(owner) - 1)] == np.arange(len(own)))]
                mine, score = scores[owner[at]], reached[at, None]
                inside = (100 * mine >= least_percent * score) & (100 * mine <= most_percent * score)
                row, column = best_of_rows(np.where(inside & ~same[owner[at]], mine, _NONE), negatives)
                found.append(
                    np.stack([own[owner[at]][row], named[at][row], reached[at][row], ids[column], mine[row, column]])
                )
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table(list(np.concatenate(found, axis=1)), names)

    near = _tiles(usable, anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    near = _merged(near, ["anchor_id"], "positive_id", "positive_score", positives)
    near = near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives")
    )
    wanted = stage(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _tiles(usable, wanted, find_negatives, schema)
    return _merged(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
