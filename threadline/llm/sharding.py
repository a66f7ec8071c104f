"""Uniform shuffle of a table into shards of exact sizes.

Rows are counted in blocks, and how many rows of each block go to each shard is drawn from the
hypergeometric law that a uniform shuffle of the whole table would follow.  Each block then deals
its rows out in a random order of its own, and each shard puts what it gets into a random order
again.  Only the counts meet on the driver: one number for each block and shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.staging import stage, unused
from threadline.llm.text_arrays import mixed

ROWS_PER_BLOCK = 1 << 17
ROWS_PER_PARTITION = 1 << 15


def hypergeometric(good: int, bad: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of ``drawn`` items from ``good + bad`` are good; exact for populations of any size.

    The probabilities are summed over 12 standard deviations around the mean, beyond which they
    are below what a double can tell from zero.
    """
    total = good + bad
    if not total or not drawn:
        return 0
    mean = drawn * (good / total)
    spread = 12 * (mean * (bad / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 12
    low = max(0, drawn - bad, int(mean - spread))
    high = min(good, drawn, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], "right"))


def communication_matrix(blocks: np.ndarray, shards: np.ndarray, seed: int) -> np.ndarray:
    """How many rows of each block go to each shard; rows and columns add up to the sizes given."""
    rng = np.random.default_rng(seed)
    room, out = [int(x) for x in shards], np.zeros((len(blocks), len(shards)), np.int64)
    for i, left in enumerate(map(int, blocks)):
        others = sum(room)
        for j, space in enumerate(room):
            others -= space
            taken = hypergeometric(space, others, left, rng)
            out[i, j], room[j], left = taken, space - taken, left - taken
    return out


def permuted(places: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each place below its size, moved by the pseudo-random permutation that its key names.

    A six-round Feistel network permutes a power of four that holds every size; places that land
    beyond their size are moved again until they don't.
    """
    half = np.uint64(max(1, -(-int(sizes.max(initial=1) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = places.astype(np.uint64), np.arange(len(places))
    while len(todo):
        left, right, key = out[todo] >> half, out[todo] & mask, keys[todo]
        for turn in range(6):
            left, right = right, left ^ (mixed(right + key + np.uint64(turn << 56)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= sizes[todo].astype(np.uint64)]
    return out.astype(np.int64)


def shard_rows(
    df: DataFrame, shards: int, seed: int = 0, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """``df`` in uniformly random order over ``shards`` shards whose sizes differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0 without gaps);
    columns of those names are replaced.  Each partition of the result holds consecutive slots of
    one shard in order.  Nulls, repeated rows and empty tables need no special care: a row's
    content never matters.  Reruns over the same partitions give the same shards.
    """
    df = df.drop("shard", "slot")
    row = unused(df, "row")
    staged = stage(df.withColumn(row, F.monotonically_increasing_id()), "shard-rows")
    part = F.shiftright(row, 33)
    found = sorted(map(tuple, staged.groupBy(part).count().collect()))
    total = sum(n for _, n in found)
    before = np.zeros((found[-1][0] if found else 0) + 2, np.int64)
    for number, count in found:
        before[number + 1] = count
    before = np.cumsum(before)
    sizes = total // shards + (np.arange(shards) < total % shards)
    blocks = np.diff(np.append(np.arange(0, total, rows_per_block), total))
    matrix = communication_matrix(blocks, sizes, seed)
    dealt = np.cumsum(matrix, axis=1)
    earlier = np.cumsum(matrix, axis=0) - matrix

    @F.pandas_udf("shard int, slot long")
    def place(rows: pd.Series) -> pd.DataFrame:
        rows = rows.to_numpy()
        rows = before[rows >> 33] + (rows & ((1 << 33) - 1))
        block = rows // rows_per_block
        salt = np.uint64(seed + 1) << np.uint64(32)
        at = permuted(rows % rows_per_block, blocks[block], mixed(salt + block.astype(np.uint64)))
        shard = (at[:, None] >= dealt[block]).sum(axis=1)
        at += earlier[block, shard] - (dealt[block, shard] - matrix[block, shard])
        slot = permuted(at, sizes[shard], mixed(~(salt + shard.astype(np.uint64))))
        return pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    runs = max(1, -(-int(sizes.max(initial=0)) // ROWS_PER_PARTITION))
    placed = staged.withColumn(row, place(row)).select(*df.columns, f"{row}.shard", f"{row}.slot")
    run = F.col("shard") * runs + F.floor(F.col("slot") / ROWS_PER_PARTITION).cast("int")
    return placed.repartitionById(shards * runs, run).sortWithinPartitions("shard", "slot")
