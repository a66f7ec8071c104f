"""Linear-trend demand forecast per product.

With months numbered x = 0..n-1 and demand y, the least-squares line with
intercept evaluated at x = n is ``(6*Sxy - 2*(n-1)*Sy) / (n*(n-1))``.  Both
parts are BIGINT sums, so the forecast is rounded half to even exactly, with no
floating-point tie errors.  Each product is one group of at most one row per
calendar month; the fit is three sums in a hash aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.numeric import div_round_half_even, sql_round_half_even
from threadline.operators.sales import (
    INDEXED_CTE,
    month_index,
    monthly_demand,
    sales_history,
)


def _trend_sums(indexed: DataFrame, min_months: int) -> DataFrame:
    x = F.col("time_index").cast("long")
    return (
        indexed.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("quantity").cast("long").alias("sy"),
            F.sum(x * F.col("quantity")).cast("long").alias("sxy"),
        )
        .where(F.col("n") >= max(min_months, 1))
    )


def _next_value_parts(n: Column, sy: Column, sxy: Column) -> tuple[Column, Column]:
    """Numerator and denominator of the fitted line's value at x = n (n >= 2)."""
    return F.lit(6) * sxy - F.lit(2) * (n - 1) * sy, n * (n - 1)


def rounded_next_value(n: Column, sy: Column, sxy: Column) -> Column:
    """The fitted value at x = n, rounded half to even; a single month forecasts itself."""
    num, den = _next_value_parts(n, sy, sxy)
    return F.when(n == 1, sy).otherwise(div_round_half_even(num, F.greatest(den, F.lit(1))))


def fit_demand_trends(indexed: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line per product over its indexed months.

    Returns product_id, months, slope, intercept (value at index 0) and the
    unrounded next_value at index n.
    """
    if min_months < 2:
        raise ValueError("a line needs at least two months")
    sums = _trend_sums(indexed, min_months)
    n, sy, sxy = F.col("n"), F.col("sy"), F.col("sxy")
    num, den = _next_value_parts(n, sy, sxy)
    slope = (F.lit(12) * sxy - F.lit(6) * (n - 1) * sy).cast("double") / (
        n * (n * n - 1)
    ).cast("double")
    intercept = (F.lit(2) * ((F.lit(2) * n - 1) * sy - F.lit(3) * sxy)).cast("double") / (
        n * (n + 1)
    ).cast("double")
    return sums.select(
        "product_id",
        n.alias("months"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (num.cast("double") / den.cast("double")).alias("next_value"),
    )


def forecast_from_index(indexed: DataFrame, as_of: dt.date, min_months: int = 3) -> DataFrame:
    """Rounded one-step forecast per product from an indexed monthly series."""
    sums = _trend_sums(indexed, min_months)
    return sums.select(
        "product_id",
        rounded_next_value(F.col("n"), F.col("sy"), F.col("sxy")).alias("predicted_demand"),
        F.lit(as_of).cast("date").alias("forecast_date"),
    )


def forecast_demand(
    items: DataFrame, orders: DataFrame, as_of: dt.date, min_months: int = 3
) -> DataFrame:
    """One-step demand forecast per product: product_id, predicted_demand, forecast_date.

    Forecasts may be negative; ``forecast_date`` is the run date, not the
    forecast month.
    """
    indexed = month_index(monthly_demand(sales_history(items, orders)))
    return forecast_from_index(indexed, as_of, min_months)


def latest_forecast(log: DataFrame) -> DataFrame:
    """One forecast per product from a log of runs: the newest run, larger value on ties.

    A ``max`` over a (date, demand) struct is a plain hash aggregate with a
    map-side partial step, so a long log is never sorted per product.
    """
    best = F.max(F.struct("forecast_date", "predicted_demand")).alias("best")
    return (
        log.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(best)
        .select(
            "product_id",
            F.col("best.predicted_demand").alias("predicted_demand"),
            F.col("best.forecast_date").alias("forecast_date"),
        )
    )


def forecast_backtest(monthly: DataFrame, min_months: int = 3) -> DataFrame:
    """Replays the forecast month by month against observed demand.

    For every month preceded by at least ``min_months`` observed months of its
    product, the earlier months alone are fitted (expanding window sums) and
    the rounded one-step forecast is compared with the month's actual demand.
    """
    by_product = Window.partitionBy("product_id").orderBy("year_month")
    before = by_product.rowsBetween(Window.unboundedPreceding, -1)
    idx = F.col("time_index").cast("long")
    series = month_index(monthly).select(
        "product_id",
        "year_month",
        "quantity",
        idx.alias("k"),
        F.sum("quantity").over(before).cast("long").alias("sy"),
        F.sum(idx * F.col("quantity")).over(before).cast("long").alias("sxy"),
    )
    k = F.col("k")
    predicted = rounded_next_value(k, F.col("sy"), F.col("sxy"))
    return series.where(k >= max(min_months, 1)).select(
        "product_id",
        F.col("year_month").alias("target_month"),
        k.cast("int").alias("history_months"),
        predicted.alias("predicted"),
        F.col("quantity").alias("actual"),
        (F.col("quantity") - predicted).alias("error"),
    )


def forecast_accuracy(backtest: DataFrame) -> DataFrame:
    """Per-product accuracy of the replayed one-step forecasts.

    months_tested, mean_abs_error, mean_error (actual minus forecast, so a
    positive bias means the trend under-forecasts) and the share of months
    whose absolute error is within 10% of the actual demand.
    """
    err = F.col("error").cast("double")
    within = F.abs(F.col("error")) <= F.abs(F.col("actual")) * 0.1
    return backtest.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("months_tested"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("mean_error"),
        F.avg(F.when(within, 1.0).otherwise(0.0)).alias("share_within_10pct"),
    )


SUMS_CTE = (
    INDEXED_CTE
    + """,
sums AS (
    SELECT product_id, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS sy,
           CAST(sum(CAST(time_index AS BIGINT) * quantity) AS BIGINT) AS sxy
    FROM indexed GROUP BY product_id HAVING count(*) >= 3
)"""
)

FIT_DEMAND_TRENDS_SQL = (
    "WITH"
    + SUMS_CTE
    + """
SELECT product_id, n AS months,
       CAST(12 * sxy - 6 * (n - 1) * sy AS DOUBLE) / CAST(n * (n * n - 1) AS DOUBLE) AS slope,
       CAST(2 * ((2 * n - 1) * sy - 3 * sxy) AS DOUBLE) / CAST(n * (n + 1) AS DOUBLE) AS intercept,
       CAST(6 * sxy - 2 * (n - 1) * sy AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE) AS next_value
FROM sums"""
)


FORECAST_DEMAND_SQL = (
    "WITH"
    + SUMS_CTE
    + f"""
SELECT product_id,
       CAST({sql_round_half_even("6 * sxy - 2 * (n - 1) * sy", "n * (n - 1)")} AS BIGINT)
           AS predicted_demand,
       DATE '2025-01-01' AS forecast_date
FROM sums"""
)

FORECAST_BACKTEST_SQL = (
    "WITH"
    + INDEXED_CTE
    + f""",
running AS (
    SELECT product_id, year_month, quantity, CAST(time_index AS BIGINT) AS k,
           CAST(sum(quantity) OVER w AS BIGINT) AS sy,
           CAST(sum(CAST(time_index AS BIGINT) * quantity) OVER w AS BIGINT) AS sxy
    FROM indexed
    WINDOW w AS (PARTITION BY product_id ORDER BY year_month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
predicted AS (
    SELECT *, CAST({sql_round_half_even("6 * sxy - 2 * (k - 1) * sy", "k * (k - 1)")} AS BIGINT) AS p
    FROM running WHERE k >= 3
)
SELECT product_id, year_month AS target_month, CAST(k AS INT) AS history_months,
       p AS predicted, quantity AS actual, quantity - p AS error
FROM predicted"""
)

FORECAST_ACCURACY_SQL = f"""
SELECT product_id, count(*) AS months_tested, avg(abs(error))::DOUBLE AS mean_abs_error,
       avg(error)::DOUBLE AS mean_error,
       avg(CASE WHEN abs(error) <= abs(actual) * 0.1 THEN 1.0 ELSE 0.0 END)::DOUBLE
           AS share_within_10pct
FROM ({FORECAST_BACKTEST_SQL}) GROUP BY product_id"""
