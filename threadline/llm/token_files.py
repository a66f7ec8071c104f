"""Token ids in compact binary blocks, in the order of their documents.

A block holds whole documents.  Its distinct ids are ranked by how often the block uses them, most
used first, and each id is written as its rank in one to four bytes.  The lengths stand apart, two
bits for each id and four ids to a control byte, so a reader finds every rank by table lookup
instead of walking through the bytes.  Blocks are rows of a Parquet table, which brings atomic
commits and any storage that Spark writes to; a second small table says how many ids come before
each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm.text_arrays import SLICE_BYTES, slices
from threadline.llm.tokens import encoder

#: Ids after which a block ends with its last document.
BLOCK_IDS = 1 << 21
END_ID = 2
BLOCK = (
    "file int, block int, ids long, doc_ids array<bigint>, lengths array<bigint>,"
    " ranked binary, control binary, data binary"
)
_NAMES = [field.split()[0] for field in BLOCK.split(",")]
#: Bytes of the four ranks that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks``."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    codes.reshape(-1)[: len(ranks)] = size - 1
    return (codes << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` wrote."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _block(number: int, docs: list[pa.Array], parts: list[tuple[np.ndarray, np.ndarray]]):
    ids = np.concatenate([ids for ids, _ in parts])
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    control, data = encode_ranks(ranks[ids])
    lengths = np.concatenate([lengths for _, lengths in parts])
    row = [
        pa.array([TaskContext.get().partitionId()], pa.int32()),
        pa.array([number], pa.int32()),
        pa.array([len(ids)], pa.int64()),
        pa.array([pa.concat_arrays(docs).to_pylist()], pa.list_(pa.int64())),
        pa.array([lengths], pa.list_(pa.int64())),
        *(pa.array([x], pa.binary()) for x in (ranked.astype("<u4").tobytes(), control, data)),
    ]
    return pa.RecordBatch.from_arrays(row, _NAMES)


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: str, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenizes ``documents`` and writes their ids, an end id after each, to the new ``folder``.

    Documents stand in ascending order of ``doc_id``, a null id first and equal ids in the order of
    their texts.  A null or empty text is its end id alone.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        number, held, docs, parts = 0, 0, [], []
        for batch in slices(batches, "text", 2 * SLICE_BYTES):
            ids, offsets = tokens.documents(batch.column("text"), END_ID)
            docs.append(batch.column("doc_id"))
            parts.append((ids, np.diff(offsets)))
            held += len(ids)
            if held >= block_ids:
                yield _block(number, docs, parts)
                number, held, docs, parts = number + 1, 0, [], []
        if parts:
            yield _block(number, docs, parts)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, BLOCK).write.parquet(
        f"{folder}/blocks"
    )
    blocks = documents.sparkSession.read.schema(BLOCK).parquet(f"{folder}/blocks")
    files = blocks.groupBy("file").agg(F.sum("ids").alias("file_ids"))
    earlier = (Window.unboundedPreceding, -1)
    files = files.withColumn(
        "file_start", F.coalesce(F.sum("file_ids").over(Window.orderBy("file").rowsBetween(*earlier)), F.lit(0))
    )
    within = Window.partitionBy("file").orderBy("block").rowsBetween(*earlier)
    blocks.select("file", "block", "ids").join(files, "file").select(
        "file",
        "block",
        (F.col("file_start") + F.coalesce(F.sum("ids").over(within), F.lit(0))).alias("start"),
    ).write.parquet(f"{folder}/starts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in ``folder``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id, and
    ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    schema = "file int, block int, doc_id long, before long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ranked = np.frombuffer(row["ranked"], "<u4")
                ids = ranked[decode_ranks(row["control"], row["data"], row["ids"])].astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                edges = np.concatenate([[0], ends * 4]).astype(np.int64)
                n = len(lengths)
                texts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer(edges), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["file"], np.int32)),
                        pa.array(np.full(n, row["block"], np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        texts.cast(pa.binary()),
                    ],
                    ["file", "block", "doc_id", "before", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    starts = spark.read.schema("file int, block int, start long").parquet(f"{folder}/starts")
    return (
        blocks.mapInArrow(read, schema)
        .join(starts, ["file", "block"])
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    )
