import random

import numpy as np
import pyarrow as pa

from texts import corpus, words
from threadline.llm import text_arrays
from threadline.llm.text_arrays import window_hashes, word_hashes, words_of


def test_words_are_those_of_the_plain_definition():
    texts = [row[1] for row in corpus()]
    found = words_of(pa.array(texts))
    for i, text in enumerate(texts):
        spans = range(found.first[i], found.first[i + 1])
        own = [bytes(found.data[found.starts[k] : found.ends[k]]).decode() for k in spans]
        assert own == words(text)


def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch):
    texts = [row[1] for row in corpus(1)]
    found = words_of(pa.array(texts))
    whole = word_hashes(found)
    plain = [w for text in texts for w in words(text)]
    assert len(set(whole.tolist())) == len(set(plain)) == len(set(zip(plain, whole.tolist())))
    monkeypatch.setattr(text_arrays, "HASH_BYTES", 64)
    assert np.array_equal(word_hashes(found), whole)


def test_windows_stay_inside_one_text():
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(200)]
    found = words_of(pa.array(texts))
    hashes, starts = window_hashes(word_hashes(found), found.first, 3)
    plain = [tuple(words(t)[i : i + 3]) for t in texts for i in range(len(words(t)) - 2)]
    assert len(starts) == len(plain)
    assert len(set(plain)) == len(set(hashes.tolist())) == len(set(zip(plain, hashes.tolist())))
