"""Removing passages that an earlier document has already.

A window is a run of 13 words.  Consecutive windows that share a minimiser (the least hash among
their runs of three words) travel to the minimiser's bucket as one packed string of text, so equal
windows always meet and each word is sent about three times instead of thirteen.  A bucket sorts
its windows and reports all but those of the smallest document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.text_arrays import (
    SLICE_BYTES,
    joined_words,
    mixed,
    places_from,
    slices,
    window_hashes,
    word_hashes,
    words_of,
)

WINDOW, RUN = 13, 3
#: Windows that one bucket should hold, and the part of all rows from which their number is estimated.
WINDOWS_PER_BUCKET, SAMPLE = 2_000_000, 0.01
_NO_ID = np.iinfo(np.int64).max


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _minimisers(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and minimiser of every window."""
    windows, at = window_hashes(hashes, first, WINDOW)
    if not len(at):
        return windows, at, windows
    runs = window_hashes(hashes, np.array([0, len(hashes)]), RUN)[0]
    least = runs[: len(hashes) - WINDOW + 1].copy()
    for i in range(1, WINDOW - RUN + 1):
        np.minimum(least, runs[i : i + len(least)], out=least)
    return windows, at, least[at]


def super_windows(hashes: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first window, number of windows, minimiser, content hash.

    A window whose minimiser is ``frequent`` goes by its own hash instead.
    """
    windows, at, least = _minimisers(hashes, first)
    if not len(at):
        return at, at, windows, windows
    least = np.where(np.isin(least, frequent), windows, least)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    content = mixed(np.add.reduceat(windows, head) + mixed(windows[head])) ^ windows[head + count - 1]
    return at[head], count, least[head], content


def plan_buckets(documents: DataFrame) -> tuple[int, np.ndarray]:
    """How many buckets the windows need, and the minimisers that would fill one by themselves.

    Both are estimated from a sample of the rows and decide only where windows meet, never which
    ones are equal.  There are at least as many buckets as shuffle partitions, and fewer than four
    frequent minimisers for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            least, n = np.unique(_minimisers(word_hashes(words), words.first)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(n)], ["minimiser", "n"])

    sampled = documents.select("text").sample(SAMPLE, seed=0).mapInArrow(count, "minimiser long, n long")
    counts = sampled.groupBy("minimiser").agg(F.sum("n").alias("n"))
    room = WINDOWS_PER_BUCKET * SAMPLE
    found = counts.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > room / 4, F.col("minimiser")))).first()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, int((found[0] or 0) / room) + 1), np.array(found[1], np.int64).view(np.uint64)


def _send(documents: DataFrame, buckets: int, frequent: np.ndarray) -> DataFrame:
    """Packed strings of text by bucket, and the passages already known to repeat.

    Of equal strings in one slice of a partition only the smallest document's travels; the others
    have an earlier document by that alone.
    """
    schema = "bucket int, ids binary, places binary, sizes binary, words binary, spans binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 * SLICE_BYTES):
            words = words_of(batch.column("text"))
            at, count, least, content = super_windows(word_hashes(words), words.first, frequent)
            if not len(at):
                continue
            owner = np.searchsorted(words.first, at, "right") - 1
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()[owner]
            place = at - words.first[owner]
            _, same = np.unique(content, return_inverse=True)
            earliest = np.full(same.max() + 1, _NO_ID)
            np.minimum.at(earliest, same, ids)
            known = ids > earliest[same]
            bucket = (mixed(least) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for number in np.flatnonzero(np.diff(edges)):
                mine = order[edges[number] : edges[number + 1]]
                new, old = mine[~known[mine]], mine[known[mine]]
                sizes = count[new] + WINDOW - 1
                start = words.starts[at[new]]
                length = words.ends[at[new] + sizes - 1] - start + 1
                text = words.data[np.minimum(places_from(start, length), len(words.data) - 1)]
                text[np.cumsum(length) - 1] = 32
                spans = np.stack([ids[old], place[old], place[old] + count[old] + WINDOW - 1])
                parts = (ids[new], place[new].astype(np.int32), sizes.astype(np.int32), text, spans)
                rows.append((int(number), *map(_packed, parts)))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)]
            yield pa.RecordBatch.from_arrays(
                columns, ["bucket", "ids", "places", "sizes", "words", "spans"]
            )

    return documents.select("doc_id", "text").mapInArrow(send, schema)


def repeated_in(ids: np.ndarray, places: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Passages (id, first word, end) whose windows also start in a smaller document.

    ``words`` are full hashes.  Windows are sorted by their own hash, and equal neighbours are
    compared word by word.
    """
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    windows, at = window_hashes(words, first, WINDOW)
    owner = np.searchsorted(first, at, "right") - 1
    own, place = ids[owner], places[owner] + at - first[owner]
    order = np.lexsort((own, windows))
    same = windows[order[1:]] == windows[order[:-1]]
    for i in range(WINDOW):
        same &= words[at[order[1:]] + i] == words[at[order[:-1]] + i]
    head = np.concatenate([[0], np.where(same, 0, np.arange(1, len(order)))])
    later = order[own[order] > own[order[np.maximum.accumulate(head)]]]
    later = later[np.lexsort((place[later], own[later]))]
    own, place = own[later], place[later]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (place[1:] > place[:-1] + 1)
    last = np.flatnonzero(np.append(new[1:], True)) if len(own) else np.zeros(0, np.int64)
    return np.stack([own[new], place[new], place[last] + WINDOW])


def repeated_passages(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """``doc_id``, ``low`` and ``high``: words low to high - 1 (from 0) that an earlier document has.

    Each of ``buckets`` is sorted in one task; their number grows with the texts by default.  A
    null ``doc_id`` counts as later than every other and is returned as null.
    """
    planned, frequent = plan_buckets(documents)
    buckets = buckets or planned

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"ids": np.int64, "places": np.int32, "sizes": np.int32}
        parts: dict[str, list[np.ndarray]] = {name: [] for name in [*kinds, "words"]}
        found = []
        for batch in batches:
            for name, kind in kinds.items():
                parts[name] += [_unpacked(x, kind) for x in batch.column(name).to_pylist()]
            for text in batch.column("words").to_pylist():
                text = pa.array([zstandard.decompress(text)], pa.large_binary())
                parts["words"].append(word_hashes(words_of(text)))
            found += [_unpacked(x, np.int64).reshape(3, -1) for x in batch.column("spans").to_pylist()]
        if parts["ids"]:
            found.append(repeated_in(*(np.concatenate(x) for x in parts.values())))
        for spans in found:
            ids = pa.array(spans[0], mask=spans[0] == _NO_ID)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, spans[1:])], ["doc_id", "low", "high"])

    sent = _send(documents, buckets, frequent).repartitionById(buckets, F.col("bucket"))
    return sent.mapInArrow(sort, "doc_id long, low long, high long")


def drop_repeated_passages(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: what is left of each text.

    Every word covered by a window whose words also start in a document with a smaller ``doc_id``
    is removed; windows are judged on the texts as given.  ``kept`` joins the other words by one
    space.  A null or empty text has no words.  A ``doc_id`` stands for one text: rows that repeat
    it lose the same words.
    """
    spans = repeated_passages(documents, buckets).groupBy(F.col("doc_id").alias("of"))
    spans = spans.agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    texts = documents.select("doc_id", "text")
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            change = np.zeros(len(words.starts) + 1, np.int64)
            for name, step in (("low", 1), ("high", -1)):
                lists = batch.column(name)
                row = words.first[pc.list_parent_indices(lists).to_numpy()]
                limit = words.first[1:][pc.list_parent_indices(lists).to_numpy()]
                np.add.at(change, np.minimum(row + pc.list_flatten(lists).to_numpy(), limit), step)
            kept = np.cumsum(change)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[words.first]
            n_words = np.diff(words.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_words),
                    pa.array(n_words - np.diff(left)),
                    joined_words(words, kept),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return joined.mapInArrow(drop, "doc_id long, n_words long, n_removed long, kept string")
