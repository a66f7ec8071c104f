"""Mixing sources to target weights, to the word.

Every document gets a random key from its id.  Within a source, documents are taken in the order
of their keys until the source's budget is spent; a budget above the source's size takes the whole
source first, once for each full epoch.  The cut is found from sums over ranges of keys, so no
source is sorted in one task, however large, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.llm.staging import stage, unused

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of keys whose sizes are summed before the cut is sought inside one of them.
KEY_RANGES = 4096


def count_words(text: Column | str) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Adds ``target`` to one row per source: its weighted part of ``share`` of all sizes.

    Sources in the order of their names, null last, take the ``weights`` in turn.  No target goes
    above ``most`` times its source's size; what is over is dealt to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most))
    level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
        .withColumn("limit", limit)
        .withColumn("all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")),
        )
        .select("source", "source_size", "target")
    )


def mix_sources(
    df: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Adds to each row of ``df`` how many of its words the mix takes, repeats counted.

    ``df`` has ``doc_id``, ``source`` and ``size`` (words, not null).  Adds ``source_size``,
    ``target`` and ``taken``.  Each source's taken words add up to its target, rounded: the
    document at the cut gives only its first words.  A null source is a source of its own; a
    source without words has the target 0; a document without words gives none; rows that share a ``doc_id`` in one source share what
    falls to them.  Reruns agree, since only ids decide.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    place = F.struct(key.alias("key"), F.col("doc_id").alias("id"))
    part = F.shiftright(key, 63 - KEY_RANGES.bit_length() + 1)
    small = df.select("source", "size", place.alias("place"), part.alias("part"))
    parts = stage(small.groupBy("source", "part").agg(F.sum("size").alias("size")), "mix-parts")
    sizes = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    plans = stage(
        source_targets(sizes, weights, share, most)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide(budget, "source_size")), F.lit(0)))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")),
        "mix-targets",
    )
    plan = plans.withColumnRenamed("source", "planned")
    same = F.col("source").eqNullSafe(F.col("planned"))

    left = F.col("rest") - (F.col("end") - F.col("size"))

    running = Window.partitionBy("source").orderBy("part")
    reached = (
        parts.withColumn("end", F.sum("size").over(running))
        .join(plan, same)
        .where((left >= 0) & (left < F.col("size")))
        .select("planned", F.col("part").alias("cut_part"), left.alias("rest"))
    )
    reached = stage(reached, "mix-ranges")
    running = Window.partitionBy("source").orderBy("place")
    cuts = (
        small.join(reached, same & (F.col("part") == F.col("cut_part")))
        .groupBy("source", "place", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("end", F.sum("size").over(running))
        .where((left >= 0) & (left < F.col("size")))
        .select(
            F.col("source").alias("cut_source"),
            F.col("place").alias("cut"),
            (left / F.col("size")).alias("cut_share"),
        )
    )
    chosen = stage(
        plan.join(cuts, F.col("planned").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"),
        "mix-cuts",
    )
    columns = [c for c in df.columns if c not in ("source_size", "target", "taken")]
    name = unused(df, "mix_plan")
    chosen = chosen.select(F.struct("*").alias(name))
    cut, size = F.col(f"{name}.cut"), F.col("size")
    last = (
        F.when(place < cut, size)
        .when(place == cut, F.round(size * F.col(f"{name}.cut_share")).cast("long"))
        .otherwise(0)
    )
    return df.join(chosen, F.col("source").eqNullSafe(F.col(f"{name}.planned")), "left").select(
        *columns,
        f"{name}.source_size",
        f"{name}.target",
        (size * F.col(f"{name}.epochs") + last).alias("taken"),
    )


def take_mixed(mixed: DataFrame) -> DataFrame:
    """The documents of ``mix_sources`` as the mix holds them: one row for each time taken.

    A document taken in part has its first words, joined by spaces, as its last copy's text.
    """
    copy = unused(mixed, "copy")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    part = F.greatest(F.col("taken") % F.col("size"), F.lit(1)).cast("int")
    first_words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, part)
    whole = F.col(copy) * F.col("size") <= F.col("taken")
    text = F.when(whole, F.col("text")).otherwise(F.array_join(first_words, " "))
    taken = mixed.where("taken > 0").withColumn(copy, F.explode(copies))
    return taken.withColumn("text", text).drop(copy)
