"""Packing tokenized documents into training sequences of fixed capacity.

Documents are tokenized once, cut into pieces where they exceed a sequence, and placed by
bounded-space online best fit: each piece goes to the open sequence that it fills most.  Open
sequences are found in a bitset keyed by free space, so a placement costs the same however many
are open; when there are too many, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.staging import stage
from threadline.llm.text_arrays import SLICE_BYTES, slices
from threadline.llm.tokens import encoder

#: Sequences that one packing task keeps open.
OPEN_SEQUENCES = 1 << 14
#: Pieces that arrive longest first, before the next such run: with room for all of them among the
#: open sequences, best fit stays within a thousandth of the fewest sequences possible.
PIECES_PER_RUN = 12_000
RUNS_PER_TASK = 20
END_ID = 2


def best_fit(lengths: Iterable[int], capacity: int, most_open: int) -> Iterator[tuple[int, int]]:
    """The sequence (from 0) and the offset in it for each length in turn, none over ``capacity``."""
    by_space: list[list[int]] = [[] for _ in range(capacity)]
    spaces = opened = count = 0  # bit i of spaces: some open sequence has i free places
    for length in lengths:
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = by_space[space].pop()
            opened -= 1
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, sequence, count = capacity, count, count + 1
        yield sequence, capacity - space
        if left := space - length:
            by_space[left].append(sequence)
            spaces |= 1 << left
            opened += 1
            if opened > most_open:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                opened -= 1
                if not by_space[fullest]:
                    spaces ^= 1 << fullest


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Documents' token ids, with an end id each, cut into pieces of ``capacity`` at most.

    Only longer documents are cut; their first piece is the short one.  A null or empty text is
    its end id alone.  ``start`` counts the document's ids before the piece and ``ids_crc32``
    checks the piece's ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        for batch in slices(batches, "text", 2 * SLICE_BYTES):
            ids, offsets = tokens.documents(batch.column("text"), END_ID)
            total = np.diff(offsets)
            count = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            short = total[row] - (count[row] - 1) * capacity
            start = np.where(piece > 0, short + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, short)
            data, low = memoryview(ids.astype("<u4")).cast("B"), (offsets[row] + start) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(low.tolist(), (low + length * 4).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, most_open: int = OPEN_SEQUENCES
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: where each piece of ``token_pieces`` is placed.

    Pieces are staged once and dealt into runs by a hash of their document and number.  A task
    packs its runs in a fixed order, so one that runs again places every piece alike.  Sequences
    have no gaps between pieces.
    """
    staged = stage(pieces, "token-pieces")
    runs = max(1, round(staged.count() / PIECES_PER_RUN))
    tasks = -(-runs // RUNS_PER_TASK)
    run = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(runs)).cast("int")
    dealt = (
        staged.withColumn("run", run)
        .withColumn("task", F.col("run") % tasks)
        .repartitionById(tasks, F.col("task"))
        .sortWithinPartitions("run", F.desc("length"), "doc_id", "piece")
        .drop("run")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: list[int] = []
        places = best_fit(iter(lengths.pop, None), capacity, most_open)
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths[:] = batch.column("length").to_pylist()[::-1]
            found = np.array([next(places) for _ in range(batch.num_rows)], np.int64)
            sequence = found[:, 0] + (batch.column("task")[0].as_py() << 40)
            kept = batch.drop_columns(["task"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(found[:, 1])],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in staged.schema)
    return dealt.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies in as few sequences as best fit finds."""
    return pack_pieces(token_pieces(documents, vocabulary, capacity), capacity)
