"""Small made-up corpora for the tests, and the plain definition of a word."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return WORD.findall(text or "")


def corpus(seed=0, count=120):
    """Random texts with copies, near copies and shared passages, and odd rows among them."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(400)
    ] + ["The", "the", "it's", "x,", "12"]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for i in range(count):
        kind = i % 6
        if kind == 1:
            text = rng.choice(texts)
        elif kind == 2:
            text = rng.choice(texts).split(" ")
            text[rng.randrange(len(text))] = "changed"
            text = " ".join(text)
        else:
            text = rng.choices(vocabulary, k=rng.randint(1, 150))
            if kind == 3:
                text[len(text) // 2 : len(text) // 2] = passage
            text = "".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for w in text)
        texts.append(text)
    texts += ["", None, " \n\t ", "word", "The " * 500, "  a   b", " ".join(vocabulary * 20)]
    sources = [None, "a", "b", "b", "é"]
    return [
        (i * 3, t, rng.choice(["en", "de", None, "xx"]), rng.choice(sources), len(t or ""))
        for i, t in enumerate(texts)
    ]


def frame(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
