"""Token totals by source, language and tokenizer that follow a changing corpus.

Changes come in batches of signed documents: 1 for a text that joins the corpus and -1 for one
that leaves it; a revised text leaves and joins.  A batch is reduced to its own totals and those
are appended, so keeping the totals costs as much as the changes, not as much as the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.staging import stage
from threadline.llm.text_arrays import SLICE_BYTES, slices
from threadline.llm.tokens import encoder
from threadline.sources.tables import path_exists

KEYS = ["source", "lang", "tokenizer"]
DELTAS = (
    "batch_id string, attempt string, parts long, source string, lang string, tokenizer string,"
    " documents long, tokens long"
)


def change_totals(changes: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """Signed documents and tokens of ``changes`` (source, lang, text, sign) by source and language.

    Null sources and languages are groups of their own; a null text has no tokens; a null sign
    counts as 0.
    """
    schema = "source string, lang string, documents long, tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        for batch in slices(batches, "text", 2 * SLICE_BYTES):
            _, offsets = tokens.encode(batch.column("text"))
            sign = batch.column("sign").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield from (
                pa.table(
                    {
                        "source": batch.column("source"),
                        "lang": batch.column("lang"),
                        "documents": sign,
                        "tokens": sign * np.diff(offsets),
                    }
                )
                .group_by(["source", "lang"])
                .aggregate([("documents", "sum"), ("tokens", "sum")])
                .select(["source", "lang", "documents_sum", "tokens_sum"])
                .rename_columns(["source", "lang", "documents", "tokens"])
                .to_batches()
            )

    parts = changes.select("source", "lang", "text", "sign").mapInArrow(count, schema)
    return parts.withColumn("tokenizer", F.lit(tokenizer)).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )


def commit_batch(store: str, batch_id: str, totals: DataFrame) -> bool:
    """Appends a batch's ``totals`` to the table at ``store``; returns whether it had to.

    A batch may be committed again, after a failure or by mistake: if the store holds it whole,
    ``totals`` isn't even computed.  Should two attempts run side by side, readers take one of them.
    Every row says how many rows its attempt has, so one that was cut short in the middle of its
    commit doesn't count.  A batch without changes leaves no trace.
    """
    spark = totals.sparkSession
    if path_exists(spark, store):
        deltas = spark.read.schema(DELTAS).parquet(store)
        if not _whole_attempts(deltas.where(F.col("batch_id") == batch_id)).isEmpty():
            return False
    totals = stage(totals, "token-totals")
    totals.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(uuid.uuid4().hex).alias("attempt"),
        F.lit(totals.count()).alias("parts"),
        *KEYS,
        "documents",
        "tokens",
    ).write.mode("append").parquet(store)
    return True


def _whole_attempts(deltas: DataFrame) -> DataFrame:
    """One attempt of each batch, among those that are there to the last row."""
    return (
        deltas.groupBy("batch_id", "attempt")
        .agg(F.count("*").alias("found"), F.max("parts").alias("parts"))
        .where("found = parts")
        .groupBy("batch_id")
        .agg(F.min("attempt").alias("attempt"))
    )


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens now in the corpus, by source, language and tokenizer."""
    deltas = spark.read.schema(DELTAS).parquet(store)
    return (
        deltas.join(_whole_attempts(deltas), ["batch_id", "attempt"], "left_semi")
        .groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
