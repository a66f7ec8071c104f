"""Quality rules: does a text's make-up diverge from what its language looks like?

Two histograms describe a text: its characters by class, and its words by the commonest words of
its language, which the corpus itself shows.  Both are compared with the language's own, taken over
the whole corpus, by Jensen-Shannon distance.  Every language named in the corpus has a reference of its own, since
scripts differ too much to share one.  Short texts have ragged histograms, so each comparison asks
for a least length, and that of characters allows short texts a larger distance.  A few plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadline.llm.text_arrays import slices, text_bytes, window_hashes, word_hashes, words_of

#: Words in each language's histogram: its commonest ones.
COMMON = 30
#: Part of a language's words in a slice of texts from which a word may be among the commonest.
LEAST_FREQUENCY = 1 / 1000
#: Classes of bytes: white space, lower-case and upper-case letters, digits, the usual punctuation
#: of prose, other ASCII marks, and bytes of characters beyond ASCII.
CLASSES, MARKS = 7, 5
PROSE_SPAN = 50
SYMBOLS = b"#*$%&|<>"
#: Words and bytes from which the two comparisons are made.
LEAST_WORDS, LEAST_BYTES = 100, 200
#: Bytes below which the limit on the distance by class widens.
FULL_BYTES = 600
#: Bytes of prose from which a language's histograms serve as a reference: fifty short texts.
LEAST_REFERENCE_BYTES = 50 * FULL_BYTES
#: Distances (0 for equal histograms, 1 for disjoint ones) above which a text is rejected.
MOST_WORD_DISTANCE, MOST_CLASS_DISTANCE = 0.29, 0.18
SPAN = 5

_CLASS = np.full(256, 5, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[128:] = 6
_BINS = CLASSES + 1 + COMMON


class Reference(NamedTuple):
    """A language's commonest words, as ascending hashes, and its histograms over all of its prose."""

    words: np.ndarray
    counts: np.ndarray


def class_counts(text: pa.Array) -> np.ndarray:
    """Per text: bytes of each class."""
    data, offsets = text_bytes(text)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(row * CLASSES + _CLASS[data], minlength=(len(offsets) - 1) * CLASSES).reshape(-1, CLASSES)


def _is_prose(classes: np.ndarray) -> np.ndarray:
    return classes[:, MARKS] * PROSE_SPAN <= classes.sum(axis=1)


def histograms(text: pa.Array, languages: list[str | None], common: dict[str, np.ndarray]) -> np.ndarray:
    """Per text: bytes by class, words that are no common word, and uses of each common word.

    Texts in languages that ``common`` doesn't have get no count of words.
    """
    out = np.zeros((len(languages), _BINS), np.int64)
    out[:, :CLASSES] = class_counts(text)
    words = words_of(text)
    hashes = word_hashes(words)
    row = np.repeat(np.arange(len(languages)), np.diff(words.first))
    number = {name: i for i, name in enumerate(common)}
    numbers = np.array([number.get(x, -1) for x in languages], np.int64)[row]
    for i, listed in enumerate(common.values()):
        own = np.flatnonzero(numbers == i)
        at = np.searchsorted(listed, hashes[own])
        found = np.append(listed, np.uint64(0))[at] == hashes[own]
        np.add.at(out, (row[own], CLASSES + np.where(found, at + 1, 0)), 1)
    return out


def divergence(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, between rows of counts; 0 where a row is empty."""
    with np.errstate(divide="ignore", invalid="ignore"):
        one, other = (x / x.sum(axis=1, keepdims=True) for x in (one, other))
        middle = (one + other) / 2
        parts = [np.nansum(np.where(x > 0, x * np.log2(x / middle), 0), axis=1) for x in (one, other)]
    return np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))


def most_class_distance(size: np.ndarray) -> np.ndarray:
    """The distance by class above which texts of ``size`` bytes are rejected."""
    return MOST_CLASS_DISTANCE * (FULL_BYTES / np.clip(size, LEAST_BYTES, FULL_BYTES)) ** 0.25


def common_words(documents: DataFrame) -> dict[str, np.ndarray]:
    """Ascending hashes of the commonest words of each value of ``lang``, over its prose.

    Languages with less than about ``LEAST_REFERENCE_BYTES`` of prose are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = batch.column("text")
            names, number = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            words = words_of(text)
            language = np.repeat(np.where(_is_prose(class_counts(text)), number, -1), np.diff(words.first))
            hashes = word_hashes(words).view(np.int64)
            for i, name in enumerate(names):
                word, n = np.unique(hashes[language == i], return_counts=True)
                often = n >= LEAST_FREQUENCY * n.sum()
                # A row without a word has the number of all words.
                columns = [
                    pa.array([name] * int(often.sum() + 1), pa.string()),
                    pa.array([*word[often].tolist(), None], pa.int64()),
                    pa.array([*n[often].tolist(), int(n.sum())], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    named = documents.select("lang", "text").where("lang != ''")
    counts = named.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    language = Window.partitionBy("lang")
    place = F.row_number().over(language.orderBy(F.col("word").isNotNull(), F.desc("n"), "word"))
    size = F.max(F.when(F.col("word").isNull(), F.col("n"))).over(language)
    ranked = counts.withColumn("place", place).withColumn("size", size)
    # At most one row more than a histogram has words for each language of some size.
    chosen = ranked.where((F.col("place") <= COMMON + 1) & (F.col("size") >= LEAST_REFERENCE_BYTES / 100))
    found: dict[str, list[int]] = {}
    for row in chosen.select("lang", "word").collect():
        found.setdefault(row["lang"], []).extend([] if row["word"] is None else [row["word"]])
    return {name: np.sort(np.array(words, np.int64).view(np.uint64)) for name, words in found.items()}


def language_references(documents: DataFrame) -> dict[str, Reference]:
    """The commonest words and the histograms of each value of ``lang`` over the prose in ``documents``.

    Texts with more than one mark unusual in prose in ``PROSE_SPAN`` bytes don't count.  Languages
    with less than ``LEAST_REFERENCE_BYTES`` of prose are left out.
    """
    bins, common = [f"n{i}" for i in range(_BINS)], common_words(documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages = batch.column("lang").to_pylist()
            found = histograms(batch.column("text"), languages, common)
            prose = _is_prose(found[:, :CLASSES])
            names, row = np.unique(np.array(languages, object), return_inverse=True)
            total = np.zeros((len(names), _BINS), np.int64)
            np.add.at(total, row[prose], found[prose])
            columns = [pa.array(names, pa.string()), *map(pa.array, total.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", *bins])

    named = documents.select("lang", "text").where(F.col("lang").isin(list(common)))
    counts = named.mapInArrow(count, ", ".join(["lang string", *(f"{x} long" for x in bins)]))
    sums = counts.groupBy("lang").agg(*(F.sum(x).alias(x) for x in bins))
    enough = sums.where(f"{' + '.join(bins[:CLASSES])} >= {LEAST_REFERENCE_BYTES}")
    return {row[0]: Reference(common[row[0]], np.array(row[1:], np.int64)) for row in enough.collect()}


def base_counts(text: pa.Array) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and repeated words of each text."""
    words = words_of(text)
    data, offsets = text_bytes(text)
    count = len(offsets) - 1
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(heads[words.ends] - heads[words.starts])])
    marks = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])

    hashes = word_hashes(words)
    runs, starts = window_hashes(hashes, words.first, SPAN)
    owner = np.searchsorted(words.first, starts, "right") - 1
    covered = np.zeros(len(hashes) + 1, np.int64)
    again = starts[_repeats(runs, owner, first_too=True)]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + SPAN, -1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])

    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = data == 10
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    filled = np.searchsorted(words.starts, edges)
    lines = np.flatnonzero(np.diff(filled) > 0)
    owner = np.searchsorted(offsets, edges[lines], "right") - 1
    hashes = np.array([hash(bytes(data[edges[i] : edges[i + 1]]).rstrip(b"\n")) for i in lines], np.int64)
    twice = owner[_repeats(hashes.view(np.uint64), owner, first_too=False)]
    return {
        "n_words": np.diff(words.first),
        "word_chars": np.diff(in_words[words.first]),
        "n_symbols": np.diff(marks[offsets]),
        "n_dup_lines": np.bincount(twice, minlength=count),
        "n_repeat_words": np.diff(repeated[words.first]),
    }


def _repeats(hashes: np.ndarray, owner: np.ndarray, first_too: bool) -> np.ndarray:
    """Places whose hash stands more than once in the same text; the first of them on request."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    found = np.zeros(len(hashes), bool)
    found[order[1:]] = same
    if first_too:
        found[order[:-1]] |= same
    return np.flatnonzero(found)


def judge_quality(documents: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """Adds counts, distances and ``kept`` to ``documents`` (``text``, ``lang`` and any others).

    ``base_failed`` marks texts of fewer than ten words or with more than a fifth of their words in
    repeated runs of five.  ``class_distance`` and ``word_distance`` compare with the language's
    reference and are null for texts that are too short for it, and where the language is null or
    has no reference.  A null text has no words and fails.
    """
    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, class_distance double, word_distance double, kept boolean"
    )
    names = [x.split()[0] for x in added.split(",")]
    documents = documents.drop(*names)

    nothing = np.zeros(_BINS, np.int64)
    common = {name: reference.words for name, reference in references.items()}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages = batch.column("lang").to_pylist()
            counts = base_counts(batch.column("text"))
            found = histograms(batch.column("text"), languages, common)
            own = [references[x].counts if x in references else None for x in languages]
            alone = np.array([x is None for x in own], bool)
            usual = np.array([nothing if x is None else x for x in own]).reshape(-1, _BINS)
            failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
            classes = divergence(found[:, :CLASSES], usual[:, :CLASSES])
            words = divergence(found[:, CLASSES:], usual[:, CLASSES:])
            size = found[:, :CLASSES].sum(axis=1)
            classes[(size < LEAST_BYTES) | alone] = np.nan
            words[(counts["n_words"] < LEAST_WORDS) | alone] = np.nan
            kept = ~failed & ~(classes > most_class_distance(size)) & ~(words > MOST_WORD_DISTANCE)
            columns = [*(pa.array(x, pa.int64()) for x in counts.values()), pa.array(failed)]
            columns += [pa.array(x, from_pandas=True) for x in (classes, words)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns, pa.array(kept)], [*batch.schema.names, *names]
            )

    schema = StructType(documents.schema.fields + StructType.fromDDL(added).fields)
    return documents.mapInArrow(judge, schema)
