"""Runnable reports of the corpus operators: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet file or folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.license_scan import scan_licenses
from threadline.llm.line_dedup import drop_boilerplate
from threadline.llm.mixing import count_words, mix_sources
from threadline.llm.near_dedup import near_duplicates
from threadline.llm.nearest import nearest_vectors
from threadline.llm.packing import pack_documents
from threadline.llm.quality import judge_quality, language_references
from threadline.llm.sharding import shard_rows
from threadline.llm.staging import stage
from threadline.llm.substring_dedup import drop_repeated_passages
from threadline.llm.token_files import read_token_files, write_token_files
from threadline.llm.token_rollups import change_totals, commit_batch, token_totals
from threadline.llm.tokens import tokenizer_file
from threadline.storage import job_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order over 40 shards of equal row counts, give or take one."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shard_rows(_table(spark, root, "documents"), 40).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_file())


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    sized = _table(spark, root, "documents").select(
        "doc_id", "source", count_words("text").alias("size")
    )
    return mix_sources(stage(sized, "document-sizes")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def write_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents' token ids as binary blocks and checks what the blocks give back."""
    folder = job_folder(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), folder, tokenizer_file())
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token totals by source, language and tokenizer after a history of changes.

    All documents join the corpus, a tenth of them as drafts of half the length.  Then the drafts are
    revised and another tenth leaves, in a batch that is committed twice; at last those that left
    join again.
    """
    whole = "named_struct('sign', {}, 'text', text)"
    draft = "named_struct('sign', {}, 'text', left(text, length(text) div 2))"
    batches = {
        "arrivals": f"array(if(part = 0, {draft.format(1)}, {whole.format(1)}))",
        "revisions": f"CASE part WHEN 0 THEN array({draft.format(-1)}, {whole.format(1)}) WHEN 1 THEN array({whole.format(-1)}) END",
        "returns": f"CASE part WHEN 1 THEN array({whole.format(1)}) END",
    }
    documents = _table(spark, root, "documents").selectExpr("source", "lang", "text", "pmod(xxhash64(doc_id), 10) AS part")
    store = f"{job_folder(spark, 'token-rollups')}/deltas"
    for batch in ("arrivals", "revisions", "revisions", "returns"):
        changes = documents.selectExpr("source", "lang", f"inline({batches[batch]})")
        commit_batch(store, batch, change_totals(changes, tokenizer_file(), "byte_bpe_50k"))
    return token_totals(spark, store)


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document; the first document of each is kept."""
    return near_duplicates(_table(spark, root, "documents")).select(
        "*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document, and whether it looks like prose of its language."""
    documents = _table(spark, root, "documents").select("doc_id", "lang", "text")
    return judge_quality(documents, language_references(documents)).drop("lang", "text")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return drop_repeated_passages(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def remove_site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that too many documents of their source share."""
    return drop_boilerplate(_table(spark, root, "documents")).select(
        "doc_id", "source", "n_lines", "n_removed", "text"
    )


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest_vectors(_table(spark, root, "embeddings"), "vec_id % 50 = 0")


def scan_for_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Where each document names a licence, and which licences its text shows."""
    labels = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return (
        scan_licenses(_table(spark, root, "documents"))
        .withColumn("phrases", F.filter("spans", lambda span: span["phrase"]))
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(phrases) AS BIGINT) AS n_base",
            "array_min(phrases.low) AS first_word",
            "array_max(phrases.low) AS last_word",
            f"{labels.format('phrases')} AS base_labels",
            f"{labels.format('spans')} AS labels",
            "coalesce(array_max(spans.share), 0D) AS score",
        )
    )
