"""Production quality: defects and inspection results per product and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.text import normalized


def production_quality(batches: DataFrame, reports: DataFrame) -> DataFrame:
    """Output, defect rate, mean inspection score and rejected batches per product and month.

    Reports are reduced to one row per batch before they meet the batches, so a batch that was
    inspected twice counts once, and only its scores count each.  Quantities count where both the
    output and its defects are known.  Batches without product or date are left out.
    """
    inspected = (
        reports.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.sum("quality_score").alias("scores"),
            F.count("quality_score").alias("n_scores"),
            F.max((normalized("remarks") == "rejected").cast("int")).alias("rejected"),
        )
    )
    known = F.col("quantity_produced").isNotNull() & F.col("defect_quantity").isNotNull()
    dated = batches.where(F.col("product_id").isNotNull() & F.col("production_date").isNotNull())
    made, defects = F.sum(F.when(known, F.col("quantity_produced"))), F.sum(F.when(known, F.col("defect_quantity")))
    return (
        dated.join(inspected, "batch_id", "left")
        .groupBy("product_id", F.trunc("production_date", "month").alias("year_month"))
        .agg(
            F.count("*").alias("batches"),
            made.alias("quantity_produced"),
            defects.alias("defect_quantity"),
            F.try_divide(defects, made).alias("defect_rate"),
            F.try_divide(F.sum("scores"), F.sum("n_scores")).alias("avg_quality_score"),
            F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected_batches"),
        )
    )


PRODUCTION_QUALITY_SQL = r"""
SELECT product_id, CAST(date_trunc('month', production_date) AS DATE) AS year_month,
       count(DISTINCT batch_id) AS batches, sum(made) AS quantity_produced, sum(defects) AS defect_quantity,
       sum(defects) / nullif(sum(made), 0) AS defect_rate,
       sum(scores) / nullif(sum(n_scores), 0) AS avg_quality_score,
       count(*) FILTER (rejected) AS rejected_batches
FROM (
    SELECT b.batch_id, product_id, production_date,
           CASE WHEN defect_quantity IS NOT NULL THEN quantity_produced END AS made,
           CASE WHEN quantity_produced IS NOT NULL THEN defect_quantity END AS defects,
           sum(quality_score) AS scores, count(quality_score) AS n_scores,
           bool_or(lower(regexp_replace(remarks, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) = 'rejected') AS rejected
    FROM production_batches b LEFT JOIN quality_reports r ON b.batch_id = r.batch_id
    WHERE product_id IS NOT NULL AND production_date IS NOT NULL
    GROUP BY b.batch_id, product_id, production_date, quantity_produced, defect_quantity
)
GROUP BY product_id, date_trunc('month', production_date)"""
