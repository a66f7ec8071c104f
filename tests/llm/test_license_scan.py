import random
import re

from pyspark.sql import functions as F

from texts import frame
from threadline.llm.license_scan import TEMPLATES, Template, scan_licenses

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = [(t.label, t.text.split()) for t in TEMPLATES if t.phrase]


def lowered_words(text):
    return PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_are_found_at_every_place(spark, monkeypatch):
    monkeypatch.setattr("threadline.llm.license_scan.PAIRS_PER_ROW", 7)
    rng = random.Random(5)
    vocabulary = ["MIT", "license", "Apache", "general", "public", "é", "ÉA", "x1", "of", "the"]
    texts = ["".join(w + rng.choice([" ", "-", ", ", "\n", "_"]) for w in rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(120)]
    texts += ["", None, " ,.", "mit", "mit license", "MIT\x00LICENSE", "mit license " * 3000, "mıt license", "mit éicense"]
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)] + [(4, texts[4], None, None, 0), (4, texts[5], None, None, 1), (None, "mit license", None, None, 1)]
    df = frame(spark, rows).withColumn("found", F.lit(1)).withColumn("text_key", F.lit("x"))
    expected = []
    for doc_id, text, *_ in rows:
        own = lowered_words(text)
        at = [(i, i + len(p), label) for i in range(len(own)) for label, p in PHRASES if own[i : i + len(p)] == p]
        expected.append((str(doc_id), len(own), sorted(at)))
    found = [
        (str(r["doc_id"]), r["n_words"], sorted((s["low"], s["high"], s["label"]) for s in r["spans"] if s["phrase"]))
        for r in scan_licenses(df).collect()
    ]
    assert sorted(found) == sorted(expected)
    assert scan_licenses(df.limit(0)).count() == 0


def test_changed_notices_are_found_and_other_texts_are_not(spark):
    rng = random.Random(6)
    notices = [t for t in TEMPLATES if not t.phrase and len(t.text.split()) > 10]
    rows, labels = [], {}
    for i in range(60):
        notice = rng.choice(notices)
        own = notice.text.upper().split()
        del own[rng.randrange(3, len(own) - 3)]
        own.insert(rng.randrange(3, len(own) - 3), "new")
        before = rng.choices("some words of the file in this".split(), k=rng.randint(0, 50))
        rows.append((i, " ".join([*before, *own, "and", "more"]), None, None, 0))
        labels[i] = notice.label
    rows += [(i, " ".join(rng.choices(sum((t.text.split() for t in notices), []), k=200)), None, None, 0) for i in range(100, 160)]
    found = {r["doc_id"]: [(s["label"], s["share"]) for s in r["spans"] if not s["phrase"]] for r in scan_licenses(frame(spark, rows)).collect()}
    assert all(labels[i] in dict(found[i]) for i in labels)
    assert all(0.7 <= share <= 1 for spans in found.values() for _, share in spans)
    assert not any(found[i] for i in range(100, 160))


def test_templates_can_be_given(spark):
    rows = [(1, "All rights reserved, all of them.", None, None, 0)]
    (row,) = scan_licenses(frame(spark, rows), [Template("own", "rights reserved", True)]).collect()
    assert [tuple(s) for s in row["spans"]] == [("own", True, 1, 3, 1.0)]
