"""Near-duplicate documents by compressed MinHash registers, confirmed on full shingle sets.

A document's set holds its distinct runs of five words.  Each set is sketched in 192 registers of
two bytes: the smallest hash that fell into the register's bucket, kept as its number of leading
zeros and ten bits after them.  Documents whose registers agree in a whole band are candidates;
candidates form clusters, and inside a cluster documents are linked on their full sets, after
registers have ruled out the pairs that are clearly too different.  A large cluster is confirmed in
blocks that share some of its documents, so a group of near copies takes work in proportion to its
size; only what stays outside the cluster's largest group is compared with all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.components import connected_components
from threadline.llm.group_joins import join_groups
from threadline.llm.key_bitmaps import likely_partners
from threadline.llm.staging import stage
from threadline.llm.text_arrays import (
    lower_ascii,
    mixed,
    slices,
    window_hashes,
    word_hashes,
    words_of,
)

WORDS = 5
#: Similarity, in percent, from which two documents are linked.
PERCENT = 85
#: Bands and registers in each.  Two sets at 85 % similarity miss every band once in four million.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Shingles in a block of a large cluster.  One part in SHARED of a block is in all of its blocks.
SHINGLES_PER_BLOCK, SHARED = 500_000, 4
_RANKS = np.argsort(np.random.default_rng(5).random((REGISTERS, REGISTERS)), axis=1).astype(np.uint8)


class Sets(NamedTuple):
    """Distinct shingle hashes of some texts: text i has items[first[i]:first[i+1]], ascending."""

    items: np.ndarray
    first: np.ndarray


def shingle_sets(column: pa.Array) -> Sets:
    """Each text's distinct runs of five words, with A-Z lower-cased.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    words = words_of(lower_ascii(column))
    hashes = word_hashes(words)
    runs, starts = window_hashes(hashes, words.first, WORDS)
    edges = np.searchsorted(starts, words.first)
    out = [np.unique(runs[low:high]) for low, high in zip(edges, edges[1:])]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(edges) == 0)):
        own = hashes[words.first[i] : words.first[i + 1]]
        out[i] = window_hashes(own, np.array([0, len(own)]), len(own))[0]
    first = np.cumsum([0, *map(len, out)])
    return Sets(np.concatenate(out) if out else np.zeros(0, np.uint64), first)


def registers_of(sets: Sets) -> np.ndarray:
    """One row of registers for each set; an empty set's mean nothing.

    Every hash falls into one bucket.  A bucket that none fell into repeats the first filled one in
    a random order of its own, which keeps the chance that two sets agree equal to their
    similarity however few shingles they have.
    """
    count = len(sets.first) - 1
    owner = np.repeat(np.arange(count), np.diff(sets.first))
    bucket = (sets.items >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
    least = np.full(count * REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(least, owner * REGISTERS + bucket.astype(np.int64), mixed(sets.items + np.uint64(1)))
    least = least.reshape(count, REGISTERS)
    empty = least == np.iinfo(np.uint64).max
    sparse = np.flatnonzero(empty.any(axis=1))
    source = np.tile(np.arange(REGISTERS), (len(sparse), 1))
    last = empty[sparse] * np.uint8(255)
    for i in range(REGISTERS):
        unset = np.flatnonzero(last[:, i])
        source[unset, i] = (last[unset] | _RANKS[i]).argmin(axis=1)
    least[sparse] = np.take_along_axis(least[sparse], source, axis=1)
    fraction, exponent = np.frexp(least.astype(float))
    zeros = np.clip(64 - exponent, 0, 63)
    bits = np.minimum(((fraction * 2 - 1) * (1 << MANTISSA_BITS)), (1 << MANTISSA_BITS) - 1)
    return ((zeros << MANTISSA_BITS) | bits.astype(np.int64)).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: equal for sets whose registers agree in all of the band."""
    keys = np.zeros((len(registers), BANDS), np.uint64)
    for i in range(ROWS):
        keys = mixed(keys + registers[:, i::ROWS] + np.uint64(1))
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimated_similarity(agree: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less those equal by accident.

    Two unrelated registers agree with a chance of 0.17 times two to the power of one minus the
    mantissa bits, and less if one set is much larger than the other.
    """
    accident = 0.169919 * 2.0 ** (1 - MANTISSA_BITS) * 4 * size * sizes / (size + sizes) ** 2
    return (agree / REGISTERS - accident) / (1 - accident)


def spanning_links(
    ids: np.ndarray, known: np.ndarray, registers: np.ndarray, sets: Sets, percent: int = PERCENT
) -> list[tuple[int, int]]:
    """Links that join all sets which chains of similar pairs connect, and no others.

    Sets with the same number in ``known`` are connected from the start, and pairs that are
    connected already aren't compared.  Sets of which too many shingles occur
    nowhere else can't be similar to any.  The others are compared on their full sets if their
    registers agree within six standard deviations of the least similarity.
    """
    size = np.diff(sets.first)
    _, item, uses = np.unique(sets.items, return_inverse=True, return_counts=True)
    shared = np.add.reduceat(uses[item] > 1, sets.first[:-1])
    order = np.flatnonzero(100 * shared >= percent * size)
    order = order[np.argsort(size[order] - shared[order], kind="stable")]
    least = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    group, marked, links = known.copy(), np.zeros(len(uses), bool), []
    for i, one in enumerate(order):
        rest = order[i + 1 :]
        rest = rest[group[rest] != group[one]]
        rest = rest[100 * np.minimum(size[rest], size[one]) >= percent * np.maximum(size[rest], size[one])]
        agree = (registers[rest] == registers[one]).sum(axis=1)
        rest = rest[estimated_similarity(agree, size[one], size[rest]) >= least]
        if not len(rest):
            continue
        own = item[sets.first[one] : sets.first[one + 1]]
        marked[own] = True
        edges = np.concatenate([[0], np.cumsum(size[rest])])
        at = np.arange(edges[-1]) + np.repeat(sets.first[rest] - edges[:-1], size[rest])
        both = np.add.reduceat(marked[item[at]], edges[:-1], dtype=np.int64)
        marked[own] = False
        for other in rest[100 * both >= percent * (size[one] + size[rest] - both)]:
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                links.append((int(ids[one]), int(ids[other])))
    return links


def sketches(documents: DataFrame) -> DataFrame:
    """Size, fingerprint and band keys of each document's set."""
    schema = "doc_id long, n_shingles long, print binary, bands array<bigint>"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            size = np.diff(sets.first)
            sums = np.zeros((2, len(sets.items) + 1), np.uint64)
            np.cumsum(sets.items, out=sums[0, 1:])
            np.cumsum(mixed(sets.items), out=sums[1, 1:])
            prints = np.ascontiguousarray((sums[:, sets.first[1:]] - sums[:, sets.first[:-1]]).T)
            keys = band_keys(registers_of(sets))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array([x.tobytes() for x in prints], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "print", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def candidate_clusters(distinct: DataFrame, count: int) -> DataFrame:
    """``node`` and ``component`` of the sets that share a band with another."""
    keys = distinct.select("doc_id", F.explode("bands").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    pairs = join_groups(keys, firsts.where("n > 1"), "key", "n", count).where("doc_id != first")
    return connected_components(pairs.select("doc_id", "first"))


def links_in_places(documents: DataFrame, dealt: DataFrame, count: int) -> DataFrame:
    """Links between similar documents that meet in a place, found on full sets.

    ``dealt`` has the ``node`` (a ``doc_id``), its cluster's ``component``, the numbers of the
    ``places`` where it meets others of the cluster, and ``known``, which is the same for
    documents that are connected already.  It is read twice: texts of documents that it lacks are
    dropped before the others are exchanged.  ``count`` is about the number of all documents.
    """
    texts = likely_partners(documents.select("doc_id", "text"), "doc_id", dealt.select("node"), count)
    texts = texts.join(dealt, F.col("doc_id") == F.col("node"))
    texts = texts.select("doc_id", "text", "component", "known", "places")
    kept = ["doc_id", "component", "known", "places"]
    schema = "doc_id long, component long, known long, places array<bigint>, registers binary, items binary"

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            items = [sets.items[a:b].tobytes() for a, b in zip(sets.first, sets.first[1:])]
            registers = [x.tobytes() for x in registers_of(sets)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(registers, pa.binary()), pa.array(items, pa.binary())],
                [*kept, "registers", "items"],
            )

    def confirm(group: pa.Table) -> pa.Table:
        items = [np.frombuffer(x, np.uint64) for x in group["items"].to_pylist()]
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16)
        first = np.cumsum([0, *map(len, items)])
        found = spanning_links(
            group["doc_id"].to_numpy(),
            group["known"].to_numpy(),
            registers.reshape(-1, REGISTERS),
            Sets(np.concatenate(items), first),
        )
        return pa.table(
            {
                "a": pa.array([a for a, _ in found], pa.int64()),
                "b": pa.array([b for _, b in found], pa.int64()),
            }
        )

    met = texts.mapInArrow(expand, schema).withColumn("place", F.explode("places")).drop("places")
    return met.groupBy("component", "place").applyInArrow(confirm, "a long, b long")


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / SHINGLES_PER_BLOCK)


def confirmed_links(documents: DataFrame, clusters: DataFrame, sizes: DataFrame, count: int) -> DataFrame:
    """Links that join the similar documents of each cluster.

    ``clusters`` has ``node`` and ``component``, ``sizes`` has ``doc_id`` and ``n_shingles`` for
    ``count`` documents.  Each block of a cluster is confirmed alone at first.  Random documents
    that all blocks hold connect what the blocks find.
    """
    members = clusters.join(sizes, clusters["node"] == sizes["doc_id"]).drop("doc_id")
    blocks = members.groupBy("component").agg(
        _blocks(F.sum("n_shingles")).alias("blocks"), F.count("*").alias("n")
    )
    members = stage(join_groups(members, blocks, "component", "n", count).drop("n"), "clusters")
    everywhere = F.pmod(F.xxhash64("node", F.lit("shared")), SHARED * F.col("blocks")) == 0
    places = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    own = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    dealt = members.select("node", "component", F.col("node").alias("known"), F.coalesce(places, own).alias("places"))
    links = stage(links_in_places(documents, dealt, count), "links-in-blocks")
    large = members.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return links
    apart = stage(_left_apart(large, links, count), "left-apart")
    return links.union(links_in_places(documents, apart, count))


def _left_apart(members: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Places in which documents outside their cluster's largest group meet all of the cluster.

    ``links`` are those found so far.  Blocks of the largest group don't meet each other, and a
    cluster that is one group has no places.
    """
    joined = connected_components(links).toDF("linked", "known")
    members = members.join(joined, F.col("node") == F.col("linked"), "left").select(
        "node", "component", "n_shingles", F.coalesce("known", "node").alias("known")
    )
    members = stage(members, "large-clusters")
    groups = members.groupBy("component", "known").agg(
        F.sum("n_shingles").alias("size"), F.count("*").alias("n")
    )
    largest = groups.groupBy("component").agg(
        F.max_by("known", F.struct("size", "known")).alias("largest"),
        _blocks(F.max("size")).alias("inner_blocks"),
        _blocks(F.sum("size") - F.max("size")).alias("outer_blocks"),
        F.sum("n").alias("n"),
    )
    members = join_groups(members, largest.where("outer_blocks > 0"), "component", "n", count)
    inside, draw = F.col("known") == F.col("largest"), F.xxhash64("node")
    outer, every = F.col("outer_blocks"), F.col("outer_blocks") + F.col("inner_blocks")
    own = F.when(inside, outer + F.pmod(draw, "inner_blocks")).otherwise(F.pmod(draw, outer))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, outer).otherwise(every) - 1)
    places = F.transform(others, lambda other: F.least(own, other) * every + F.greatest(own, other))
    return members.select("node", "component", "known", places.alias("places"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that chains of similar documents reach, the
    document's own included.  Equal sets are one node of the graph, so copies cost no comparisons.
    Documents without words, or with a null id, are linked with nothing; rows that share a
    ``doc_id`` count as one document.
    """
    found = stage(sketches(documents), "sketches")
    usable = found.where("n_shingles > 0 and doc_id is not null")
    distinct = stage(
        usable.groupBy("print", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")
        ),
        "distinct-sketches",
    )
    count = distinct.count()
    clusters = candidate_clusters(distinct, count * BANDS)
    links = confirmed_links(documents, clusters, distinct.select("doc_id", "n_shingles"), count)
    joined = connected_components(links)
    firsts = distinct.select("print", "n_shingles", F.col("doc_id").alias("first"))
    firsts = firsts.join(joined, F.col("first") == F.col("node"), "left").select(
        "print", "n_shingles", F.coalesce("component", "first").alias("component")
    )
    return found.join(firsts, ["print", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
