import zlib
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from texts import corpus, frame
from threadline.llm import queries
from threadline.llm.packing import best_fit, pack_documents
from threadline.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from threadline.llm.token_rollups import change_totals, commit_batch, token_totals
from threadline.llm.tokens import Encoder, tokenizer_file


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab's ,.tre 　  é日1\n\r\t\x0b\x85\x1c(<|>🙂-_l")), max_size=6))
def test_parts_give_the_ids_of_whole_texts(encoder, plain, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", "a", " ", "\n", ".", "<"]), max_size=6).map("".join), max_size=4))
def test_special_strings_get_their_own_ids(encoder, plain, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [plain(t) for t in texts]
    assert encoder.encode(pa.array(["a <|endoftext|> b"]))[0].tolist().count(50256) == 1


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_ranks_come_back(ranks):
    control, data = encode_ranks(np.array(ranks, np.uint32))
    assert decode_ranks(control, data, len(ranks)).tolist() == ranks


def test_files_give_back_every_document_in_order(spark, scratch_dir, plain):
    rows = corpus(3)
    write_token_files(frame(spark, rows), scratch_dir, tokenizer_file(), block_ids=2000)
    found = read_token_files(spark, scratch_dir).orderBy("doc_id").collect()
    start = 0
    for (doc_id, text, *_), row in zip(rows, found, strict=True):
        ids = [*plain(text), 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        start += len(ids)


def test_empty_table_and_null_or_repeated_ids_make_files(spark, scratch_dir):
    write_token_files(frame(spark, []), f"{scratch_dir}/none", tokenizer_file())
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    rows = [(None, "b", None, None, None), (1, "a", None, None, None), (1, "a", None, None, None)]
    write_token_files(frame(spark, rows), f"{scratch_dir}/odd", tokenizer_file())
    found = read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in found] == [(None, 0), (1, 2), (1, 4)]


def test_best_fit_fills_the_fullest_sequence_and_closes_it_first():
    assert list(best_fit([6, 7, 3, 4], 10, 9)) == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert list(best_fit([6, 7, 3, 4], 10, 1)) == [(0, 0), (1, 0), (0, 6), (2, 0)]


def test_packing_places_every_piece_once_without_gaps(spark, plain):
    rows = corpus(4) + [(0, "once more", None, None, 1), (None, "no id", None, None, 1)]
    found = pack_documents(frame(spark, rows), tokenizer_file(), capacity=100).collect()
    texts = sorted((d if d is not None else -1, t or "") for d, t, *_ in rows)
    total, expected = 0, set()
    for doc_id, text in texts:
        ids = np.array([*plain(text), 2], "<u4")
        total += len(ids)
        edges = [0, *range((len(ids) - 1) % 100 + 1, len(ids) + 1, 100)]
        for piece, (low, high) in enumerate(zip(edges, edges[1:])):
            expected.add((doc_id, piece, low, high - low, zlib.crc32(ids[low:high].tobytes())))
    seen = {(r[0] if r[0] is not None else -1, *r[1:5]) for r in found}
    assert seen == expected and len(found) == len(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= ceil(total / 100) * 1.03 + 1
    assert pack_documents(frame(spark, []), tokenizer_file()).count() == 0


def test_rollups_follow_inserts_deletes_revisions_and_replays(spark, scratch_dir, plain):
    store, schema = f"{scratch_dir}/deltas", "source string, lang string, text string, sign int"

    def commit(batch, rows):
        changes = spark.createDataFrame(rows, schema)
        commit_batch(store, batch, change_totals(changes, tokenizer_file(), "v1"))

    first = [("a", "en", "one two", 1), ("a", "en", "three", 1), (None, None, None, 1), ("b", "de", "x", 1)]
    commit("first", first)
    commit("second", [("a", "en", "three", -1), ("a", "en", "three four", 1), ("b", "de", "x", -1)])
    commit("first", first)
    found = {tuple(r) for r in token_totals(spark, store).collect()}
    tokens = len(plain("one two")) + len(plain("three four"))
    assert found == {("a", "en", "v1", 2, tokens), (None, None, "v1", 1, 0)}


def test_totals_after_a_history_are_those_of_the_table(spark, scratch_dir, plain, monkeypatch):
    rows, batches = corpus(12), []
    frame(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")

    def commit(store, batch, totals):
        batches.append((batch, totals.where("documents < 0 or tokens < 0").count()))
        commit_batch(store, batch, totals)

    monkeypatch.setattr(queries, "commit_batch", commit)
    expected = {}
    for _, text, lang, source, _ in rows:
        n, tokens = expected.get((source, lang), (0, 0))
        expected[source, lang] = (n + 1, tokens + len(plain(text)))
    found = queries.count_tokens(spark, scratch_dir).collect()
    assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in found} == expected
    assert len(batches) > len({b for b, _ in batches}) > 1 and any(n for _, n in batches)


def test_an_attempt_cut_short_does_not_count(spark, scratch_dir):
    store = f"{scratch_dir}/deltas"
    totals = spark.createDataFrame([("a", "en", "v1", 1, 5)], "source string, lang string, tokenizer string, documents long, tokens long")
    commit_batch(store, "first", totals)
    part = spark.read.parquet(store).selectExpr("batch_id", "'0' attempt", "2L parts", "source", "lang", "tokenizer", "documents", "tokens")
    part.write.mode("append").parquet(store)
    assert [r["tokens"] for r in token_totals(spark, store).collect()] == [5]


def test_a_stored_batch_is_not_computed_again(spark, scratch_dir):
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    totals = spark.createDataFrame([("a", "en", "v1", 1, 5), (None, None, "v1", 1, 7)], schema)
    store = f"{scratch_dir}/deltas"
    assert commit_batch(store, "first", totals)
    fails = totals.where("raise_error('computed') IS NULL")
    assert not commit_batch(store, "first", fails)
    assert commit_batch(store, "second", totals)
    assert sorted(r["tokens"] for r in token_totals(spark, store).collect()) == [10, 14]


def test_token_counts_ignore_clashing_columns(spark, scratch_dir):
    rows = corpus(13, 30)
    df = frame(spark, rows).withColumn("sign", F.lit("x")).withColumn("part", F.lit("y"))
    df.write.parquet(f"{scratch_dir}/documents.parquet")
    assert sum(r["documents"] for r in queries.count_tokens(spark, scratch_dir).collect()) == len(rows)
