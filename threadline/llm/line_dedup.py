"""Boilerplate lines: lines that stand on too large a part of their own site's different pages.

A text that was copied many times is one page, not many, or its own lines would pass for
boilerplate and go from every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.near_dedup import near_duplicates
from threadline.llm.staging import stage, unused

#: A line is boilerplate if it stands on more than this part of its site's pages, and on five.
MOST_SHARE, LEAST_PAGES = 0.01, 5


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    """What lines are compared by: the text without blanks around it; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _page_marks(text: Column | str) -> Column:
    return F.array_compact(F.array_distinct(F.transform(_lines(text), _mark)))


def common_lines(
    pages: DataFrame, site: str, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``site``, ``mark`` and ``least`` of each line on more than ``least`` pages of its site.

    Pages with the same lines are one page, and a page counts once for each different line.  Sums
    are taken before rows are exchanged, so neither a large site nor a line that all pages share
    gathers in one task.
    """
    different = pages.select(F.col(site).alias("site"), _page_marks("text").alias("marks")).distinct()
    found = different.select("site", F.explode("marks").alias("mark"))
    found = found.groupBy("site", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    totals = different.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("pages"))
    least = F.greatest(F.col("pages") * most_share, F.lit(least_pages - 0.5))
    return (
        found.join(totals, F.col("site").eqNullSafe(F.col("of")))
        .select("site", "mark", "n", least.alias("least"))
        .where("n > least")
        .drop("n")
    )


def _by_site(lines: DataFrame) -> DataFrame:
    return lines.groupBy("site").agg(F.collect_list("mark").alias("marks"))


def lines_to_spare(pages: DataFrame, site: str, common: DataFrame) -> DataFrame:
    """``site``, ``page`` (the hash of its marks) and the ``marks`` of common lines that it keeps.

    Where a line is common only because near copies of a page repeat it, one page of each group
    of near copies keeps it.
    """
    listed = _by_site(common).withColumnRenamed("site", "of")
    own = pages.select(F.col(site).alias("site"), "text", _page_marks("text").alias("own"))
    own = own.join(listed, F.col("site").eqNullSafe(F.col("of"))).select(
        "site", F.xxhash64("own").alias("page"), F.array_intersect("own", "marks").alias("marks"), "text"
    )
    own = stage(own.where(F.size("marks") > 0).dropDuplicates(["site", "page"]), "pages-with-common-lines")
    texts = own.dropDuplicates(["page"]).select(F.col("page").alias("doc_id"), "text")
    groups = near_duplicates(texts).select(F.col("doc_id").alias("page"), "component_id")
    standing = own.select("site", "page", F.explode("marks").alias("mark")).join(groups, "page")
    standing = standing.groupBy("site", "mark", "component_id").agg(F.min("page").alias("page"))
    standing = stage(standing, "groups-with-common-lines")
    counted = standing.groupBy(F.col("site").alias("of"), F.col("mark").alias("line")).agg(F.count("*").alias("n"))
    same = F.col("site").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("line"))
    copied = common.join(counted, same).where("n <= least").select("of", "line")
    return standing.join(copied, same, "left_semi").groupBy("site", "page").agg(F.collect_list("mark").alias("marks"))


def drop_boilerplate(
    pages: DataFrame,
    site: str = "source",
    most_share: float = MOST_SHARE,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """``pages`` with their site's boilerplate taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``.  Other lines, blank ones included, stay as they are and in
    order.  A null text stays null and has no lines; pages without a site form a site.  Exact
    copies of a page keep its lines; of near copies, one page keeps the lines that only they share.
    The marks are few (a site has at most its mean lines per page divided by ``most_share``), and
    Spark sends them to the pages, not the pages to them, as long as they are below its broadcast
    limit.
    """
    pages = pages.drop("n_lines", "n_removed")
    of, marks = unused(pages, "boilerplate_site"), unused(pages, "boilerplate_marks")
    at, page, spared = (unused(pages, f"spared_{x}") for x in ("site", "page", "marks"))
    common = stage(common_lines(pages, site, most_share, least_pages), "common-lines")
    known = _by_site(common).toDF(of, marks)
    spare = stage(lines_to_spare(pages, site, common), "spared-lines").toDF(at, page, spared)

    none = F.array().cast("array<bigint>")
    own = F.array_intersect(_page_marks("text"), F.coalesce(F.col(marks), none))
    gone = F.array_except(own, F.coalesce(F.col(spared), none))

    def without(gone: Column) -> Column:
        return F.filter(_lines("text"), lambda line: ~F.coalesce(F.array_contains(gone, _mark(line)), F.lit(False)))

    # As the one element of an array, what goes from a page is found once, not for every line.
    left = F.element_at(F.transform(F.array(gone), without), 1)
    lines, text = unused(pages, "kept_lines"), F.col("text")
    joined = (
        pages.join(known, F.col(site).eqNullSafe(F.col(of)), "left")
        .join(spare, F.col(site).eqNullSafe(F.col(at)) & (F.xxhash64(_page_marks("text")) == F.col(page)), "left")
        .withColumn(lines, left)
    )
    size = F.when(text.isNull(), 0).otherwise(F.size(_lines("text")))
    return joined.select(
        *(F.array_join(lines, "\n").alias(c) if c == "text" else F.col(c) for c in pages.columns),
        size.cast("long").alias("n_lines"),
        (size - F.when(text.isNull(), 0).otherwise(F.size(lines))).cast("long").alias("n_removed"),
    )
