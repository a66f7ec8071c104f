"""Periodic runs: stretches of a text in which the same few words come over and over.

A run of period q repeats its first q words until it ends.  Runs are sought on a grid of places
that no run can slip through: every run of a period holds a grid word and the word one period
further on, and how far the text agrees from both, forwards and backwards, gives the run's ends.
Agreement comes from an index over a difference cover: only six of every 31 suffixes are sorted,
and any two places reach sorted ones at the same distance within 31 words.

A slice of many texts is worked on at once, with a mark of its own between texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from threadline.llm.text_arrays import joined_words, mixed, places_from, slices, word_hashes, words_of

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Differences of these residues give every number modulo ``CYCLE``.
COVER, CYCLE = np.array([0, 1, 3, 8, 12, 18]), 31
#: Words that agree on one side at least of some pair of grid words in every run.
NEAR_WORDS = 8
#: Pairs of places that are looked at together.
PAIRS_AT_ONCE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _meeting_residues() -> np.ndarray:
    """For each difference of two places, the first one's residue when both stand on the cover."""
    table = np.zeros(CYCLE, np.int64)
    for residue in COVER:
        table[(COVER - residue) % CYCLE] = residue
    return table


_MEETING = _meeting_residues()


def agreeing(codes: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words agree from ``one`` and ``other`` on, compared word by word up to ``most``."""
    most = np.broadcast_to(most, one.shape)
    count = np.zeros(len(one), np.int64)
    left = np.flatnonzero(most > 0)
    while len(left):
        left = left[codes[one[left] + count[left]] == codes[other[left] + count[left]]]
        count[left] += 1
        left = left[count[left] < most[left]]
    return count


class CommonExtensions:
    """How many words agree from any two places of a text on.

    Suffixes that start on the cover are sorted, by whole cycles of words at a time.  Neighbours'
    agreement, in cycles, is kept as minima over runs of one, two, four and more neighbours, so
    the agreement of any two sorted suffixes is the lesser of two minima.
    """

    def __init__(self, codes: np.ndarray):
        """``codes`` are one positive number for each word."""
        self.codes = np.concatenate([codes, np.zeros(3 * CYCLE, np.int64)])
        cycles = np.arange(len(codes) // CYCLE + 1) * CYCLE
        places = (cycles[:, None] + COVER).ravel()
        hashes = np.zeros(len(places), np.uint64)
        for i in range(CYCLE):
            hashes = hashes * _BASE + self.codes[places + i].astype(np.uint64)
        ranks = [np.unique(mixed(hashes), return_inverse=True)[1]]
        ahead = len(COVER)
        while ahead < len(places) and ranks[-1].max() + 1 < len(places):
            after = np.zeros(len(places), np.int64)
            after[:-ahead] = ranks[-1][ahead:] + 1
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + after, return_inverse=True)[1])
            ahead *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.place_in_order = np.empty(len(order), np.int64)
        self.place_in_order[order] = np.arange(len(order))
        one, other, cycles = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int32)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.maximum(one, other) < len(places)
            same = np.flatnonzero(inside)
            same = same[ranks[level][one[same]] == ranks[level][other[same]]]
            cycles[same] += 1 << level
            one[same] += len(COVER) << level
            other[same] += len(COVER) << level
        self.minima = [cycles]
        while 2 << (len(self.minima) - 1) <= len(cycles):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _cycles(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whole cycles that agree from two different places on the cover on."""
        numbers = (x // CYCLE * len(COVER) + np.searchsorted(COVER, x % CYCLE) for x in (one, other))
        one, other = (self.place_in_order[x] for x in numbers)
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k, minima in enumerate(self.minima):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(minima[low[at]], minima[high[at] - (1 << k)])
        return found

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words that agree from ``one`` and ``other``, two arrays of different places, on."""
        shift = (_MEETING[(other - one) % CYCLE] - one) % CYCLE
        count = agreeing(self.codes, one, other, shift)
        far = np.flatnonzero(count == shift)
        one, other = one[far] + shift[far], other[far] + shift[far]
        more = self._cycles(one, other) * CYCLE
        count[far] += more + agreeing(self.codes, one + more, other + more, CYCLE)
        return count


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, word number and period of grid places, in portions.

    The longer the period, the wider the grid: all in all a text of n words has about n log n / 2.
    """
    most = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = places_from(np.ones(len(sizes), np.int64), most)
    step = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    count = -(-(sizes[text] - period) // step)
    ends = np.cumsum(count)
    low = 0
    while low < len(count):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        run = np.repeat(np.arange(low, high), count[low:high])
        turn = places_from(np.zeros(high - low, np.int64), count[low:high])
        yield text[run], turn * step[run], period[run]
        low = high


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Text, start, length and period of every run, in this order of rows and of sorting.

    Text i has the word hashes ``first[i]`` to ``first[i + 1] - 1``.
    """
    sizes = np.diff(first)
    count = len(sizes)
    # One mark before each text and one at the end; no two are equal, so nothing agrees across them.
    codes = np.empty(len(hashes) + count + 1, np.int64)
    marks = first + np.arange(count + 1)
    inner = np.ones(len(codes), bool)
    inner[marks] = False
    codes[inner] = np.unique(hashes, return_inverse=True)[1] + count + 2
    codes[marks] = np.arange(1, count + 2)
    padded = np.concatenate([codes, np.zeros(NEAR_WORDS, np.int64)])
    backwards = np.concatenate([codes[::-1], np.zeros(NEAR_WORDS, np.int64)])
    found = []
    for text, word, period in _grid(sizes):
        place = marks[text] + 1 + word
        same = codes[place] == codes[place + period]
        place, period = place[same], period[same]
        ahead = agreeing(padded, place, place + period, NEAR_WORDS)
        mirror = len(codes) - 1 - place
        back = agreeing(backwards, mirror, mirror - period, NEAR_WORDS)
        near = np.maximum(ahead, back) == NEAR_WORDS
        found.append(np.stack([place[near], period[near]]))
    place, period = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    if not len(place):
        return np.zeros((4, 0), np.int64)

    # Only texts with a pair that may belong to a run are indexed.
    text = np.searchsorted(marks, place, "right") - 1
    chosen = np.unique(text)
    lengths = sizes[chosen] + 1
    codes = np.append(codes[places_from(marks[chosen], lengths)], count + 1)
    moved = np.cumsum(lengths) - lengths
    place += (moved - marks[chosen])[np.searchsorted(chosen, text)]
    ahead, back = CommonExtensions(codes), CommonExtensions(codes[::-1])
    mirror = len(codes) - place
    start, end = np.empty_like(place), np.empty_like(place)
    for low in range(0, len(place), PAIRS_AT_ONCE):
        run = slice(low, low + PAIRS_AT_ONCE)
        start[run] = place[run] - back(mirror[run], mirror[run] - period[run])
        end[run] = place[run] + period[run] + ahead(place[run], place[run] + period[run])
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    # A run found by a multiple of its period has the same ends.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    owner = np.searchsorted(moved, start, "right") - 1
    out = np.stack([chosen[owner], start - moved[owner] - 1, end - start, period])
    return out[:, np.lexsort((out[3], out[1], out[0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``runs`` and ``collapsed`` to ``documents``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every longest
    stretch of at least 24 words and three periods, by start and then period; the period is the
    shortest one.  ``collapsed`` is the text without the words that a run holds after its first
    period, joined by one space.  A null or empty text has no words and no runs.  Words are
    compared by 64-bit hashes.  Columns of ``documents`` with the new names are replaced.
    """
    added = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    added = StructType.fromDDL(added)
    documents = documents.drop(*added.names)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            text, start, length, period = find_runs(word_hashes(words), words.first)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, words.first[text] + start + period, 1)
            np.add.at(change, words.first[text] + start + length, -1)
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            runs = pa.StructArray.from_arrays(list(map(pa.array, (start, length, period))), ["start", "length", "period"])
            columns = [
                pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                joined_words(words, np.cumsum(change)[:-1] == 0),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added.names])

    return documents.mapInArrow(collapse, StructType(documents.schema.fields + added.fields))
