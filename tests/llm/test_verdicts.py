"""Verdicts on quality, boilerplate and shards against their plain definitions."""

import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from texts import corpus, frame, words
from threadline.llm import quality, queries
from threadline.llm.line_dedup import drop_boilerplate
from threadline.llm.text_arrays import word_hashes, words_of


def byte_class(byte):
    char = chr(byte)
    if char in " \t\n\v\f\r":
        return "blank"
    if byte > 127:
        return "other"
    for name, test in (("small", str.islower), ("capital", str.isupper), ("digit", str.isdigit)):
        if test(char):
            return name
    return "prose" if char in ".,;:!?'\"()-" else "mark"


def distance(one, other):
    total = 0
    for key in one.keys() | other.keys():
        a, b = one[key] / sum(one.values()), other[key] / sum(other.values())
        total += sum(x * math.log2(2 * x / (a + b)) for x in (a, b) if x) / 2
    return math.sqrt(max(total, 0))


def test_verdicts_are_those_of_the_plain_histograms(spark, monkeypatch):
    monkeypatch.setattr(quality, "LEAST_REFERENCE_BYTES", 3000)
    monkeypatch.setattr(quality, "LEAST_FREQUENCY", 0)
    rows = corpus(21, 300) + [(5000 + i, " ".join(random.Random(i).choices(["%%", "|x|", "##", "word"], k=k)), "en", "a", 0) for i, k in enumerate([60, 150, 400])]
    classes = {r[0]: Counter(map(byte_class, (r[1] or "").encode())) for r in rows}
    prose = [r for r in rows if 50 * classes[r[0]]["mark"] <= sum(classes[r[0]].values())]
    usual = {}
    for lang in ("en", "de", "xx"):
        own = [r for r in prose if r[2] == lang]
        often = Counter(w for r in own for w in words(r[1]))
        tie = lambda w: word_hashes(words_of(pa.array([w]))).view("int64")[0]
        common = set(sorted(often, key=lambda w: (-often[w], tie(w)))[: quality.COMMON])
        shown = lambda text, common=common: Counter(w if w in common else None for w in words(text))
        usual[lang] = sum((classes[r[0]] for r in own), Counter()), sum((shown(r[1]) for r in own), Counter()), shown

    df = frame(spark, rows)
    found = {r["doc_id"]: r for r in quality.judge_quality(df, quality.language_references(df)).collect()}
    for doc_id, text, lang, *_ in rows:
        row, size, kept = found[doc_id], len((text or "").encode()), not found[doc_id]["base_failed"]
        if lang in usual and size >= 200:
            away = distance(classes[doc_id], usual[lang][0])
            assert row["class_distance"] == pytest.approx(away, abs=1e-6)
            kept &= away <= 0.18 * (600 / min(size, 600)) ** 0.25
        if lang in usual and len(words(text)) >= 100:
            away = distance(usual[lang][2](text), usual[lang][1])
            assert row["word_distance"] == pytest.approx(away, abs=1e-6)
            kept &= away <= 0.29
        assert row["kept"] == kept
    assert {r["kept"] for r in found.values()} == {True, False}


def test_a_language_is_known_by_its_own_common_words(spark):
    rng, letters = random.Random(1), "aeioukmnts"
    word = lambda: "".join(rng.choices(letters, k=rng.randint(2, 7)))
    common, rare = [word() for _ in range(20)], [word() for _ in range(3000)]
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else rng.choice(rare) for _ in range(300))
    rows = [(i, prose(), "fi", "a", 0) for i in range(50)]
    rows.append((99, " ".join(rng.choices(rare, k=300)), "fi", "a", 0))
    df = frame(spark, rows)
    found = {r["doc_id"]: r for r in quality.judge_quality(df, quality.language_references(df)).collect()}
    assert [i for i, r in found.items() if not r["kept"]] == [99]
    assert found[99]["class_distance"] < 0.1


def test_lines_go_by_their_share_of_the_sites_pages(spark):
    rng = random.Random(2)
    shared = [f"shared line {i}" for i in range(30)]
    rows = []
    for i in range(400):
        own = [f"page {i} says {rng.random()}" for _ in range(rng.randint(6, 9))]
        seen = [line for k, line in enumerate(shared) if rng.random() < k / 700]
        lines = own + seen
        rng.shuffle(lines)
        rows.append((i, "\n".join(["", *lines, " " + lines[0] + "\t"]), None, rng.choice(["a", "a", "b", None]), 0))
    pages, on = Counter(r[3] for r in rows), Counter()
    for _, text, _, site, _ in rows:
        on.update({(site, line.strip(" \t")) for line in text.split("\n") if line.strip(" \t")})
    gone = {key for key, n in on.items() if n >= 5 and n > 0.01 * pages[key[0]]}
    assert 5 < len(gone) < 60
    for row in drop_boilerplate(frame(spark, rows)).collect():
        lines = rows[row["doc_id"]][1].split("\n")
        left = [x for x in lines if (row["source"], x.strip(" \t")) not in gone]
        assert (row["text"], row["n_lines"], row["n_removed"]) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_shard_rows_say_what_they_hold(spark, scratch_dir):
    rows = corpus(3)
    frame(spark, rows).withColumn("law", F.lit(1)).write.parquet(f"{scratch_dir}/documents.parquet")
    text = {r[0]: (r[1] or "").encode() for r in rows}
    found = queries.shard_documents(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    for row in found:
        own = text[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(own) + 16, zlib.crc32(own), "rows", None)
    counts = Counter(r["shard"] for r in found)
    assert max(counts.values()) - min(counts.get(i, 0) for i in range(40)) <= 1
