import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from texts import corpus, frame, words
from threadline.llm import periodic_runs as pr
from threadline.llm.text_arrays import word_hashes, words_of


def plain_runs(text):
    """Every start and period tried in turn; the shortest period of equal stretches stays."""
    own, found = words(text), {}
    for period in range(1, len(own) // 3 + 1):
        start = 0
        while start + period < len(own):
            end = start + period
            while end < len(own) and own[end] == own[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items()), own


def periodic_texts(count=150):
    rng = random.Random(8)
    for _ in range(count):
        text = []
        while len(text) < rng.randint(1, 400):
            base = rng.choices("abcde", k=rng.choice([1, 2, 3, 5, 8, 30, 60]))
            text += (base * 40)[: rng.randint(1, 5 * len(base) + 20)]
        yield " ".join(text)


def test_runs_are_those_of_the_plain_search():
    texts = [*periodic_texts(), "", None, "a " * 24, "a " * 23, "x " * 5000, "a b " * 12, *(r[1] for r in corpus(3, 40))]
    column = words_of(pa.array(texts))
    found = pr.find_runs(word_hashes(column), column.first)
    for i, text in enumerate(texts):
        assert list(map(tuple, found[1:, found[0] == i].T)) == plain_runs(text)[0], text


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_agreement_is_counted_to_the_word(letters):
    rng = np.random.default_rng(letters)
    codes = rng.integers(1, letters + 1, 700)
    codes[400:600] = codes[100:300]
    index = pr.CommonExtensions(codes)
    one, other = rng.integers(0, 700, (2, 3000))
    one, other = one[one != other], other[one != other]
    for a, b, n in zip(one, other, index(one, other)):
        most = 700 - max(a, b)
        differ = np.flatnonzero(codes[a : a + most] != codes[b : b + most])
        assert n == (differ[0] if len(differ) else most)


def test_texts_lose_repeated_periods(spark):
    texts = [*periodic_texts(40), None, "", "kept  as\nit is", "a b " * 30]
    rows = [(i, t, None, "a", 0) for i, t in enumerate(texts)] + [(None, "c " * 99, None, None, None), (3, texts[3], "en", "b", 0)]
    df = frame(spark, rows).withColumn("runs", F.lit(1)).withColumn("period", F.lit("old"))
    found = pr.collapse_runs(df).collect()
    assert len(found) == len(rows)
    for row in found:
        runs, own = plain_runs(row["text"])
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(own) and row["period"] == "old"
        assert list(map(tuple, row["runs"])) == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert pr.collapse_runs(df.limit(0)).count() == 0
