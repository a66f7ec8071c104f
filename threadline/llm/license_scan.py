"""Finding licence phrases and notices in texts by diagonal voting.

Every pair of neighbouring words is looked up among the pairs of the templates.  Each hit votes for
a diagonal: the place in the text less the place in the template.  A passage that follows a template
collects its votes on one diagonal, or on a few neighbouring ones where words were added or left
out, and is then compared with the template word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.staging import stage
from threadline.llm.text_arrays import MARKS, lower_ascii, slices, window_hashes, word_hashes, words_of


class Template(NamedTuple):
    """``text`` stands for ``label``; a phrase must be there word by word, a notice for the most part.

    The text has two to 64 words in small letters and digits, with a blank between them.
    """

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu"
        " general public license as published by the free software foundation",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc", "licensed under cc by"),
    Template("cc", "licensed under a creative commons attribution"),
)
#: A notice is there if at least this part of its words is, in order.
LEAST_SHARE = 0.7
#: Neighbouring diagonals up to this far apart belong to one passage of a notice.
DRIFT = 4
#: Pairs of words in one row that is sent to be looked up.
PAIRS_PER_ROW = 1 << 16
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPANS = "spans array<struct<label:string,phrase:boolean,low:long,high:long,share:double>>"


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words, and each text's first pair among them."""
    words = words_of(lower_ascii(column), MARKS)
    pairs, starts = window_hashes(word_hashes(words), words.first, 2)
    return pairs.view(np.int64), np.searchsorted(starts, words.first)


def word_pairs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``place`` and ``pair`` (a hash) of every two neighbouring words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pairs, first = _pairs(batch.column("text"))
            counts = -(-np.diff(first) // PAIRS_PER_ROW)
            row = np.repeat(np.arange(batch.num_rows), counts)
            low = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * PAIRS_PER_ROW
            edges = np.append(first[row] + low, len(pairs)).astype(np.int32)
            keys = batch.select(["doc_id", "text_key"]).take(pa.array(row))
            columns = [*keys.columns, pa.array(low), pa.ListArray.from_arrays(pa.array(edges), pa.array(pairs))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "low", "pairs"])

    sent = documents.select("doc_id", "text_key", "text").mapInArrow(
        hashed, "doc_id long, text_key long, low long, pairs array<bigint>"
    )
    return sent.select("doc_id", "text_key", "low", F.posexplode("pairs").alias("pos", "pair")).select(
        "doc_id", "text_key", (F.col("low") + F.col("pos")).alias("place"), "pair"
    )


def passages(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Per text with any: ``found``, the diagonals (least and greatest) that may follow a template."""
    rows = []
    for number, template in enumerate(templates):
        pairs = _pairs(pa.array([template.text]))[0].tolist()
        votes = len(pairs) if template.phrase else max(2, len(pairs) // 4)
        drift = 0 if template.phrase else DRIFT
        rows += [(number, at, pair, votes, drift) for at, pair in enumerate(pairs)]
    known = documents.sparkSession.createDataFrame(rows, "template int, at int, pair long, votes int, drift int")
    # At most 63 rows for each template.
    hits = word_pairs(documents).join(F.broadcast(known), "pair")
    one = ["doc_id", "text_key", "template", "votes", "drift"]
    diagonals = hits.groupBy(*one, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("seen")
    )
    across = Window.partitionBy(*one).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(across) > F.col("drift"), F.lit(True))
    merged = (
        diagonals.where(F.bit_count("seen") >= F.least(F.lit(2), "votes"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(across))
        .groupBy(*one, "passage")
        .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"), F.bit_or("seen").alias("seen"))
        .where(F.bit_count("seen") >= F.col("votes"))
    )
    return merged.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("template", "low", "high")).alias("found")
    )


def scan_licenses(documents: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` of every document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  ``spans``
    lists each place where a template stands: its ``label``, whether it is a ``phrase``, its first
    word and the word after its last one, and the ``share`` of the template's words that stand
    there in order (1 for a phrase).  Null and empty texts have no words and no spans; rows that
    repeat a ``doc_id`` are scanned each for itself.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = stage(passages(texts, templates), "licence-passages")
    wanted = found.withColumnsRenamed({"doc_id": "of", "text_key": "key"})
    same = (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("of"))
    parts = [template.text.split(" ") for template in templates]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(lower_ascii(batch.column("text")), MARKS)
            rows = []
            for (first, end), places in zip(zip(words.first, words.first[1:]), batch.column("found").to_pylist()):
                spans = []
                for place in places:
                    wanted, template = parts[place["template"]], templates[place["template"]]
                    low = max(0, place["low"])
                    high = min(end - first, place["high"] + len(wanted))
                    own = [
                        bytes(words.data[words.starts[i] : words.ends[i]]).decode()
                        for i in range(first + low, first + high)
                    ]
                    blocks = SequenceMatcher(None, wanted, own, autojunk=False).get_matching_blocks()
                    share = sum(x.size for x in blocks) / len(wanted)
                    if share >= (1 if template.phrase else LEAST_SHARE):
                        last = blocks[-2]
                        spans.append((template.label, template.phrase, low + blocks[0].b, low + last.b + last.size, share))
                names = ("label", "phrase", "low", "high", "share")
                rows.append([dict(zip(names, x)) for x in sorted(spans, key=lambda x: x[2:])])
            kind = pa.list_(
                pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("low", pa.int64()), ("high", pa.int64()), ("share", pa.float64())])
            )
            columns = [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(rows, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "spans"])

    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    others = texts.select("doc_id", "text_key", count.alias("n_words")).join(wanted, same, "left_anti")
    checked = texts.join(wanted, same).select("doc_id", "text", "found")
    return checked.mapInArrow(check, f"doc_id long, n_words long, {SPANS}").union(
        others.select("doc_id", "n_words", F.array().cast(SPANS.removeprefix("spans ")))
    )
