import random

import numpy as np
import pyarrow as pa
import pytest

from texts import corpus, frame, words
from threadline.llm import near_dedup, substring_dedup
from threadline.llm.components import connected_components
from threadline.llm.key_bitmaps import likely_partners
from threadline.llm.line_dedup import drop_boilerplate
from threadline.llm.near_dedup import near_duplicates
from threadline.llm.substring_dedup import drop_repeated_passages
from threadline.llm.text_arrays import word_hashes, words_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    own = [w.translate(LOWER) for w in words(text)]
    return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} - {()}


def linked_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [near_dedup.SHINGLES_PER_BLOCK, 300])
def test_near_duplicates_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", block)
    rows = corpus(5, 240)
    base = [f"w{i}" for i in range(300)]
    for i in range(40):  # a chain: each text is like the next, but the ends differ
        base[i * 5 : i * 5 + 3] = [f"c{i}a", f"c{i}b", f"c{i}c"]
        rows.append((10_000 - i, " ".join(base), None, None, 0))
    found = {tuple(r) for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == linked_groups(rows)


def test_only_documents_outside_the_largest_group_meet_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 100)
    members = [(i, 0, 10) for i in range(100)] + [(i, 500, 10) for i in range(500, 600)]
    links = [(0, i) for i in range(1, 95)] + [(500, i) for i in range(501, 600)]
    members = spark.createDataFrame(members, "node long, component long, n_shingles long")
    apart = near_dedup._left_apart(members, spark.createDataFrame(links, "a long, b long"), 200)
    met = {row["node"]: set(row["places"]) for row in apart.collect()}
    assert set(met) == set(range(100))  # the other cluster is one group
    assert all(len(met[i]) == 1 for i in range(95))
    assert all(met[i] & met[j] for i in range(95, 100) for j in range(100))


def test_texts_outside_clusters_are_dropped_before_they_are_exchanged(spark, monkeypatch):
    joined = []

    def counted(*args):
        joined.append(likely_partners(*args))
        return joined[-1]

    monkeypatch.setattr(near_dedup, "likely_partners", counted)
    rows = [(i, " ".join(f"w{i // 2 if i < 20 else i}x{k}" for k in range(50 + i % 2)), None, None, 0) for i in range(600)]
    found = {tuple(r) for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == linked_groups(rows)
    left = {r["doc_id"] for r in joined[0].collect()}
    assert left >= set(range(20)) and len(left) < 60


def test_no_wanted_key_is_lost(spark):
    rows = spark.createDataFrame([(i * 7 - 90_000,) for i in range(30_000)] * 2 + [(None,)], "id long")
    wanted = rows.where("id % 10 = 0").union(spark.createDataFrame([(None,)], "id long"))
    left = likely_partners(rows, "id", wanted, 30_000)
    assert left.where("id % 10 = 0").count() == wanted.where("id is not null").count()
    assert left.where("id is null").isEmpty() and left.count() < 9_000
    assert likely_partners(rows, "id", wanted.limit(0), 0).isEmpty()


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    rows = [(None, "a b c", None, None, 0), (4, "A b  C", None, None, 0), (4, "a b c", None, None, 0), (2, None, None, None, 0), (1, "", None, None, 0)]
    found = sorted(map(tuple, near_duplicates(frame(spark, rows)).collect()), key=str)
    assert found == [(1, 0, 1), (2, 0, 2), (4, 1, 4), (4, 1, 4), (None, 1, None)]


def test_registers_estimate_similarity_without_bias():
    rng = np.random.default_rng(0)
    for size, common in ((12, 10), (400, 360), (3000, 2000)):
        errors = []
        for _ in range(60):
            items = rng.integers(0, 2**63, 2 * size - common).astype(np.uint64)
            one, other = np.sort(items[:size]), np.sort(items[size - common :])
            sets = near_dedup.Sets(np.concatenate([one, other]), np.array([0, size, 2 * size]))
            a, b = near_dedup.registers_of(sets)
            guess = near_dedup.estimated_similarity((a == b).sum(), size, np.array(size))
            errors.append(guess - common / (2 * size - common))
        assert abs(np.mean(errors)) < 0.04


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 40)] + [(5, 5), (None, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 100) for i in range(100, 161)} | {(i, 7) for i in [7, *range(20, 40)]}


def expected_left(rows):
    starts, out = {}, {}
    for doc_id, text, *_ in rows:
        own = words(text)
        for i in range(len(own) - 12):
            window = tuple(own[i : i + 13])
            starts[window] = min(doc_id, starts.get(window, doc_id))
    for doc_id, text, *_ in rows:
        own = words(text)
        gone = {k for i in range(len(own) - 12) if starts[tuple(own[i : i + 13])] < doc_id for k in range(i, i + 13)}
        out[doc_id] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


@pytest.mark.parametrize("buckets", [1, 7])
def test_passages_are_removed_as_by_looking_at_every_window(spark, buckets):
    rows = corpus(6, 240)
    found = drop_repeated_passages(frame(spark, rows), buckets).collect()
    expected = expected_left(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(rows)
    assert sum(n for _, n, _ in expected.values()) > 1000


def test_words_that_share_half_a_hash_are_different(spark):
    one, other = (word_hashes(words_of(pa.array([x])))[0] for x in ("n216579", "n257316"))
    assert one != other and one >> np.uint64(32) == other >> np.uint64(32)
    rows = [(i, f"a b c d e f {w} g h i j k l", None, None, 0) for i, w in enumerate(["n216579", "n257316", "n216579"])]
    assert [r["n_removed"] for r in drop_repeated_passages(frame(spark, rows)).orderBy("doc_id").collect()] == [0, 0, 13]


def test_windows_around_a_frequent_phrase_spread_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_BUCKET", 400)
    monkeypatch.setattr(substring_dedup, "SAMPLE", 1.0)
    rng = random.Random(3)
    texts = [" ".join([*rng.choices("abcdefgh", k=11), "one of the", *rng.choices("abcdefgh", k=11)]) for _ in range(500)]
    texts += [texts[i] + " more" for i in range(0, 500, 50)]
    rows = [(i, text, None, None, 0) for i, text in enumerate(texts)]
    buckets, frequent = substring_dedup.plan_buckets(frame(spark, rows))
    assert buckets > 8 and 0 < len(frequent) < 4 * buckets
    found = drop_repeated_passages(frame(spark, rows)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_left(rows)


def test_passages_of_odd_tables(spark):
    assert drop_repeated_passages(frame(spark, [])).count() == 0
    text = " ".join(map(str, range(20)))
    rows = [(None, text, None, None, 0), (3, text, None, None, 0), (3, text, None, None, 0)]
    found = sorted((str(r[0]), r["n_removed"]) for r in drop_repeated_passages(frame(spark, rows)).collect())
    assert found == [("3", 0), ("3", 0), ("None", 20)]


def test_boilerplate_is_judged_by_site(spark):
    rows = [(i, f"Menu \nown {i}\n\nMenu", None, "a", 0) for i in range(6)]
    rows += [(i, f"own {i}\n menu", None, "a", 0) for i in range(6, 30)]
    rows += [(i, f"Menu\nx{i}", None, None, 0) for i in range(30, 36)] + [(40, None, None, "a", 0), (41, "Menu", None, "b", 0)]
    pages = frame(spark, rows)
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in drop_boilerplate(pages, "source", 0.5, 5).collect()}
    assert found[0] == ("Menu \nown 0\n\nMenu", 4, 0) and found[7] == ("own 7", 2, 1)
    assert found[30] == ("x30", 2, 1) and found[40] == (None, 0, 0) and found[41] == ("Menu", 1, 0)
    assert drop_boilerplate(frame(spark, [])).count() == 0


def test_copied_pages_are_not_boilerplate(spark):
    text = "\n".join(" ".join(f"w{i}x{k}" for k in range(12)) for i in range(20))
    rows = [(i, f"Menu\nown {i}", None, "a", 0) for i in range(30)]
    rows += [(i, text, None, source, 0) for i, source in zip(range(100, 140), "ab" * 20)]
    near = [text.replace("w", "v").replace(f"v{i % 20}x5", f"new{i}") for i in range(40)]
    rows += [(200 + i, x, None, "a", 0) for i, x in enumerate(near)]
    found = {r["doc_id"]: r["text"] for r in drop_boilerplate(frame(spark, rows)).collect()}
    assert all(found[i] == f"own {i}" for i in range(30))
    assert all(found[i] == text for i in range(100, 140))
    left = [found[200 + i] for i in range(40)]
    assert {x for t in near for x in t.split("\n")} == {x for t in left for x in t.split("\n")}
    assert sum(len(x) > 0.8 * len(near[0]) for x in left) == 1
