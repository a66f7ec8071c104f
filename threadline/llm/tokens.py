"""Token ids of whole texts by the ``tokenizers`` library, without encoding a word twice.

Byte-level BPE never joins a character to the white space after it, nor a letter to a punctuation
mark after it, so a text may be cut between them: the ids of the parts, in order, are the ids of
the whole.  Texts repeat most of those parts, so each distinct part is encoded once and the ids of
whole texts are gathered from a table.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadline.llm.text_arrays import SPACES, text_bytes

#: Distinct parts that a worker remembers before it starts a new table.
KNOWN_PARTS = 700_000
#: Parts encoded in one call, whose results take far more memory than their ids.
PARTS_AT_ONCE = 20_000
_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])
_POINT = np.array([chr(i) in string.punctuation for i in range(256)])


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes columns of text; a special token's string gets that token's id."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [x.content.encode() for x in added]
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, parts: pa.Array) -> None:
        for low in range(0, len(parts), PARTS_AT_ONCE):
            self._learn_some(parts.slice(low, PARTS_AT_ONCE))
        self.known = pa.concat_arrays([self.known, parts])

    def _learn_some(self, parts: pa.Array) -> None:
        texts = parts.cast(pa.binary()).cast(pa.string(), safe=False).to_pylist()
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        lists = [x.ids for x in encoded]
        ends = self.ends[-1] + np.cumsum([len(x) for x in lists])
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(lists), np.uint32))
        self.ends = np.append(self.ends, ends)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's offset in it; null is empty."""
        data, offsets = text_bytes(column)
        edges = part_edges(data, offsets, self.whole)
        if len(edges) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        parts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            len(edges) - 1,
            [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))],
        ).dictionary_encode()
        if len(self.known) > KNOWN_PARTS:
            self._forget()
        rows = pc.index_in(parts.dictionary, value_set=self.known)
        if rows.null_count:
            new = parts.dictionary.filter(rows.is_null())
            rows = rows.to_numpy(zero_copy_only=False)
            rows[np.isnan(rows)] = len(self.known) + np.arange(len(new))
            self._learn(new)
        rows = np.asarray(rows).astype(np.int64)
        starts = self.ends[rows]
        lengths = self.ends[rows + 1] - starts
        order = parts.indices.to_numpy()
        starts, lengths = starts[order], lengths[order]
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(starts - done[:-1], lengths)]
        return ids, done[np.searchsorted(edges, offsets)]


    def documents(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with the id ``end`` after each text's own ids."""
        ids, offsets = self.encode(column)
        offsets = offsets + np.arange(len(offsets))
        out = np.full(offsets[-1], end, np.uint32)
        own = np.ones(len(out), bool)
        own[offsets[1:] - 1] = False
        out[own] = ids
        return out, offsets


def part_edges(data: np.ndarray, offsets: np.ndarray, whole: Iterable[bytes] = ()) -> np.ndarray:
    """Where texts may be cut: at their ends, and before white space or a mark after a character.

    No cut is made inside the strings in ``whole``.

    White space outside ASCII joins the white space after it, so no cut is made after characters
    that could be such (those of two bytes from C2, and those of three bytes from E1 to E3).
    """
    if not len(data):
        return np.zeros(1, np.int64)
    space = SPACES[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] | _POINT[data[1:]] & _LETTER[data[:-1]]
    cut[2:-1] &= data[:-2] != 0xC2
    cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3) | (data[2:-1] < 0x80)
    text = data.tobytes()
    for token in whole:
        at = text.find(token)
        while at >= 0:
            cut[at + 1 : at + len(token)] = False
            at = text.find(token, at + 1)
    cut[offsets] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for the vocabulary at ``path``."""
    return Encoder(path)
