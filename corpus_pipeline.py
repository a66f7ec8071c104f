"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left and is written before the next one
reads it, so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.line_dedup import drop_boilerplate
from threadline.llm.mixing import count_words, mix_sources, take_mixed
from threadline.llm.near_dedup import near_duplicates
from threadline.llm.packing import pack_documents
from threadline.llm.quality import judge_quality, language_references
from threadline.llm.staging import stage
from threadline.llm.tokens import tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _on_documents(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to the columns of documents; any others travel along out of its reach.

    The result has the columns of ``docs``, with ``n_chars`` counted anew.
    """
    others = [c for c in docs.columns if c not in COLUMNS]
    apart = [F.struct(*others).alias("others")] if others else []
    changed = change(docs.select(*COLUMNS, *apart)).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*(c if c in COLUMNS else F.col(f"others.`{c}`") for c in docs.columns))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that look like prose of their language; nulls and noise go."""
    references = language_references(docs)
    return _on_documents(docs, lambda own: judge_quality(own, references).where("kept"))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that too many documents of their source share."""
    return _on_documents(docs, drop_boilerplate)


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    later = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return _on_documents(docs, lambda own: own.join(later, "doc_id", "left_anti"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions: documents are left out or repeated."""
    return _on_documents(
        docs, lambda own: take_mixed(mix_sources(own.withColumn("size", count_words("text"))))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", drop_site_boilerplate),
    ("near-duplicates", keep_first_of_similar),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
