"""Exact integer rounding expressions.

Spark's ``bround`` works on doubles or on decimals of a fixed scale, and both
can land on the wrong side of an exact .5.  These helpers divide two BIGINT
columns and round the exact quotient using integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_quotient(multiple: Column, den: Column) -> Column:
    """``multiple / den`` for a BIGINT that is an exact multiple of ``den``."""
    return (multiple.cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")


def div_round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, exactly; ``den`` must be positive."""
    rem = F.pmod(num, den)
    q = exact_quotient(num - rem, den)
    twice = rem * 2
    return (
        F.when(twice > den, q + 1)
        .when(twice < den, q)
        .when(F.pmod(q, F.lit(2)) == 1, q + 1)
        .otherwise(q)
    )


def sql_round_half_even(num: str, den: str) -> str:
    """SQL text for ``num / den`` rounded half to even with integer arithmetic only."""
    rem = f"(((({num}) % ({den})) + ({den})) % ({den}))"
    quot = f"((({num}) - {rem}) // ({den}))"
    return (
        f"({quot} + CASE WHEN 2 * {rem} > ({den}) THEN 1 WHEN 2 * {rem} < ({den}) THEN 0 "
        f"WHEN {quot} % 2 <> 0 THEN 1 ELSE 0 END)"
    )


def div_round_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, exactly; ``den`` must be positive."""
    twice = F.abs(num) * 2 + den
    return F.signum(num).cast("long") * exact_quotient(twice - F.pmod(twice, den * 2), den * 2)
