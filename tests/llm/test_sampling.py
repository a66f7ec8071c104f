import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from texts import corpus, frame, words
from threadline.llm.mixing import count_words, mix_sources, take_mixed
from threadline.llm.nearest import nearest_vectors
from threadline.llm.quality import base_counts, divergence, judge_quality, language_references
from threadline.llm.sharding import communication_matrix, hypergeometric, permuted, shard_rows


def test_shards_hold_every_row_once_in_gapless_slots(spark):
    rows = corpus(7) + [(0, "twice", "en", "a", 1)] * 2
    df = frame(spark, rows).withColumn("shard", F.lit("old")).withColumn("row", F.lit(1))
    found = shard_rows(df, 7, rows_per_block=20).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    sizes = Counter(r["shard"] for r in found)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in found} == {(s, i) for s in sizes for i in range(sizes[s])}
    assert shard_rows(frame(spark, []), 3).count() == 0


def test_counts_add_up_and_follow_the_hypergeometric_law():
    blocks, shards = np.array([50, 7, 43]), np.array([34, 33, 33])
    total = np.zeros((3, 3))
    for seed in range(400):
        matrix = communication_matrix(blocks, shards, seed)
        assert (matrix.sum(1) == blocks).all() and (matrix.sum(0) == shards).all()
        total += matrix
    assert np.allclose(total / 400, np.outer(blocks, shards) / 100, atol=0.5)
    rng = np.random.default_rng(1)
    drawn = [hypergeometric(6, 9, 5, rng) for _ in range(20_000)]
    for k in range(6):
        chance = math.comb(6, k) * math.comb(9, 5 - k) / math.comb(15, 5)
        assert abs(np.mean(np.array(drawn) == k) - chance) < 0.02
    huge = [hypergeometric(10**12, 39 * 10**12, 10**6, rng) for _ in range(50)]
    assert abs(np.mean(huge) - 25_000) < 150


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutations_move_every_place(size):
    places = permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
    assert sorted(places) == list(range(size)) and (size < 64 or (places != np.arange(size)).mean() > 0.9)


def plain_targets(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def test_mix_takes_each_sources_target_to_the_word(spark):
    rows = corpus(8, 300) + [(None, "a b c d e", None, "a", 0)] * 2
    df = frame(spark, rows).withColumn("size", count_words("text"))
    df = df.withColumn("epochs", F.lit("own")).withColumn("copy", F.lit("own"))
    found = mix_sources(df).collect()
    sizes, taken = Counter({r["source"]: 0 for r in found}), Counter()
    for r in found:
        assert r["size"] == len(words(r["text"])) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    targets = plain_targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(str, mix_sources(df).collect())) == sorted(map(str, found))
    copies = take_mixed(mix_sources(df)).collect()
    assert sum(len(words(r["text"])) for r in copies) == sum(taken.values())
    assert mix_sources(frame(spark, []).withColumn("size", count_words("text"))).count() == 0


def test_quality_counts_are_those_of_the_plain_definitions():
    import pyarrow as pa

    texts = [r[1] for r in corpus(9)] + ["a b c d e\na b c d e\n \na b c d e", "x\r\nx\ny#<\ny#<", "é日" * 9]
    found = base_counts(pa.array(texts))
    for i, text in enumerate(texts):
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        expected = (len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(x[i]) for x in found.values()) == expected


def test_prose_is_kept_and_noise_is_not(spark):
    import random

    rng, usual = random.Random(0), "the of and to a in is that it for was on are".split()
    rare = ["".join(rng.choices("etaoinsh", k=6)) for _ in range(900)]
    prose = lambda: " ".join(rng.choice(usual if rng.random() < 0.45 else rare) for _ in range(300)) + "."
    rows = [(i, prose(), "en", "a", 0) for i in range(60)]
    rows += [(100, " ".join(f"{w}%%#" for w in rng.choices(rare, k=300)), "en", "a", 0), (101, None, None, None, None), (102, "short", "en", None, 0)]
    df = frame(spark, rows).withColumn("kept", F.lit("old"))
    found = judge_quality(df, language_references(df)).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {100, 101, 102}
    assert {r["doc_id"] for r in found if r["base_failed"]} == {101, 102}
    empty = frame(spark, [])
    assert judge_quality(empty, language_references(empty)).count() == 0


def test_each_language_is_compared_with_itself(spark):
    import random

    rng = random.Random(1)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(200)) + "."
    latin, cyrillic = "aeiolnrtsc", "аеиолнртск"
    rows = [(i, prose(latin), "it", "a", 0) for i in range(40)]
    rows += [(i, prose(cyrillic), "ru", "a", 0) for i in range(100, 140)]
    rows += [(200, prose(cyrillic), None, "a", 0), (201, prose(cyrillic), "bg", "a", 0)]
    rows += [(300, prose("#%&123"), "it", "a", 0)]  # made-up noise
    rows += [(301, prose("#%&123")[:400], "it", "a", 0), (302, prose(latin)[:400], "it", "a", 0)]
    df = frame(spark, rows)
    found = {r["doc_id"]: r for r in judge_quality(df, language_references(df)).collect()}
    assert {i for i, r in found.items() if not r["kept"]} == {300, 301}
    assert {i for i, r in found.items() if r["class_distance"] is None} == {200, 201}


def test_divergence_runs_from_0_to_1():
    one, other = np.array([[1, 1, 0], [1, 0, 0], [0, 0, 0]]), np.array([[2, 2, 0], [0, 5, 5], [1, 0, 0]])
    assert divergence(one, other) == pytest.approx([0, 1, 0])


def test_nearest_vectors_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((700, 24)).astype(np.float32)
    vectors[100:140] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (1150, [None] * 24), (1200, [1.0]), (None, [1.0] * 24), (1250, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = [tuple(r) for r in nearest_vectors(df, "vec_id % 50 = 0").collect()]
    full = vectors.astype(float)
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    expected = []
    for q in range(0, 700, 50):
        score = (unit * unit[q]).sum(axis=1).round(12)
        score[q] = -9
        expected += [(q, i + 1, int(k)) for i, k in enumerate(np.lexsort((np.arange(700), -score))[:5])]
    assert sorted(r[:3] for r in found) == expected
    assert all(r[3] == pytest.approx(unit[r[0]] @ unit[r[2]], abs=1e-12) for r in found)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert nearest_vectors(few, "vec_id % 50 = 0").count() == 2
    assert nearest_vectors(df.limit(0), "vec_id % 50 = 0").count() == 0


def test_a_source_without_words_has_no_part_in_the_mix(spark):
    rows = [(i, "a b c d", "en", "full", 7) for i in range(9)]
    rows += [(20, "", "en", "empty", 0), (21, None, "en", "empty", None), (22, " \n", None, None, 0)]
    mixed = mix_sources(frame(spark, rows).withColumn("size", count_words("text")))
    found = {r["doc_id"]: (r["source_size"], r["target"], r["taken"]) for r in mixed.collect()}
    assert {found[i] for i in (20, 21, 22)} == {(0, 0.0, 0)}
    assert sum(taken for _, _, taken in found.values()) == 54
    assert {r["source"] for r in take_mixed(mixed).collect()} == {"full"}
    silent = mix_sources(frame(spark, rows[9:]).withColumn("size", count_words("text")))
    assert {tuple(r)[-3:] for r in silent.collect()} == {(0, 0.0, 0)}
