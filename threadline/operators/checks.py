"""Integrity checks over the ERP tables: keys, references and declared types.

Each check is a set of independent per-table plans combined with
``unionByName``.  Key checks are one hash aggregate per table; reference checks
count the child values and then anti-join them against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.operators.tasks import task_count
from threadline.schemas import (
    DECIMAL_LIMITS,
    FOREIGN_KEYS,
    KEYED_TABLES,
    LENGTH_LIMITS,
    key_column,
)

#: Parents that many rows refer to; other parents have a few rows each.
BUSY_PARENTS = ("products", "suppliers", "customers")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL or repeated first-column values per table: table_name, key_value, row_count.

    The keys of all tables are tagged with their table and dealt together, so the
    check is a single exchange however many tables it covers.  Hardly any key
    repeats, so they are counted after that, in tasks of a fixed size.
    """
    keys = _union(
        [
            tables[name].select(
                F.lit(name).alias("table_name"), F.col(key_column(name)).alias("key_value")
            )
            for name in KEYED_TABLES
        ]
    )
    dealt = keys.repartition(task_count(keys), "table_name", "key_value")
    counts = dealt.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))


def _child_values(tables: Mapping[str, DataFrame], busy: bool) -> DataFrame:
    """(ref, missing_id) of every child value whose parent is a busy one, or of all others."""
    by_child: dict[str, list[tuple[int, str]]] = {}
    for ref, (child, column, parent, _) in enumerate(FOREIGN_KEYS):
        if (parent in BUSY_PARENTS) == busy:
            by_child.setdefault(child, []).append((ref, column))
    pairs = [
        tables[child].select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(ref).alias("ref"), F.col(column).alias("missing_id"))
                        for ref, column in refs
                    ]
                )
            ).alias("pair")
        )
        for child, refs in by_child.items()
    ]
    return _union(pairs).select("pair.ref", "pair.missing_id").where(F.col("missing_id").isNotNull())


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child values with no parent row, per declared reference; NULL children pass.

    The reference columns are unpivoted into (reference, value) pairs.  Values of
    busy parents are counted before they travel, so that a popular product is a
    few rows.  All others hardly repeat: they are dealt over tasks of a fixed size
    and counted there, and anti-joined once against the parents' keys tagged the
    same way.  A parent key that comes twice does no harm there, so keys are not
    de-duplicated.
    """
    pair = ["ref", "missing_id"]
    busy = _child_values(tables, busy=True).groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    others = _child_values(tables, busy=False)
    counted = (
        busy.unionByName(others.withColumn("n", F.lit(1).cast("long")))
        .repartition(task_count(others), *pair)
        .groupBy(*pair)
        .agg(F.sum("n").alias("row_count"))
    )
    by_parent: dict[tuple[str, str], list[int]] = {}
    for ref, (_, _, parent, key) in enumerate(FOREIGN_KEYS):
        by_parent.setdefault((parent, key), []).append(ref)
    parents = _union(
        [
            tables[parent].where(F.col(key).isNotNull()).select(
                F.explode(F.array(*[F.lit(ref) for ref in refs])).alias("ref"),
                F.col(key).alias("missing_id"),
            )
            for (parent, key), refs in by_parent.items()
        ]
    )
    child_table = F.create_map(
        *[x for ref, (c, _, _, _) in enumerate(FOREIGN_KEYS) for x in (F.lit(ref), F.lit(c))]
    )
    child_column = F.create_map(
        *[x for ref, (_, col, _, _) in enumerate(FOREIGN_KEYS) for x in (F.lit(ref), F.lit(col))]
    )
    return counted.join(parents, ["ref", "missing_id"], "left_anti").select(
        child_table[F.col("ref")].alias("child_table"),
        child_column[F.col("ref")].alias("child_column"),
        "missing_id",
        "row_count",
    )


def type_problems(table: str) -> list[tuple[str, Column, str]]:
    """(column, failing predicate, problem) for every declared limit on ``table``."""
    problems = []
    for (name, column), limit in LENGTH_LIMITS.items():
        if name == table:
            problems.append((column, F.length(F.col(column)) > limit, "too_long"))
    for (name, column), decimal in DECIMAL_LIMITS.items():
        if name == table:
            value = F.col(column)
            problems.append(
                (column, value.isNotNull() & value.try_cast(decimal).isNull(), "out_of_range")
            )
    return problems


def check_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values that break a declared length or decimal range, once per distinct offending row.

    Each table is scanned once and only rows failing a check go further: they
    are tagged with their table, serialized, de-duplicated together in one
    aggregate, and their failed checks are exploded into one finding per column.
    """
    frames = []
    for name in KEYED_TABLES:
        problems = type_problems(name)
        if not problems:
            continue
        findings = [
            F.when(
                predicate,
                F.struct(F.lit(column).alias("column"), F.lit(problem).alias("problem")),
            )
            for column, predicate, problem in problems
        ]
        flagged = tables[name].where(reduce(lambda a, b: a | b, [p for _, p, _ in problems]))
        frames.append(
            flagged.select(
                F.lit(name).alias("table_name"),
                F.col(key_column(name)).alias("row_id"),
                F.to_json(F.struct(*tables[name].columns)).alias("row"),
                F.array_compact(F.array(*findings)).alias("failed"),
            )
        )
    return (
        _union(frames)
        .distinct()
        .select("table_name", "row_id", F.explode("failed").alias("finding"))
        .select(
            "table_name",
            F.col("finding.column").alias("column_name"),
            "row_id",
            F.col("finding.problem").alias("problem"),
        )
    )


def audit_summary(
    primary: DataFrame, foreign: DataFrame, types: DataFrame
) -> DataFrame:
    """Findings per (check, table_name, column_name) with finding and row counts."""
    key_names = F.create_map(
        *[x for name in KEYED_TABLES for x in (F.lit(name), F.lit(key_column(name)))]
    )
    pk = primary.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("findings"), F.sum("row_count").alias("rows_affected")
    ).select(
        F.lit("primary_key").alias("check"),
        "table_name",
        key_names[F.col("table_name")].alias("column_name"),
        "findings",
        "rows_affected",
    )
    fk = foreign.groupBy("child_table", "child_column").agg(
        F.count(F.lit(1)).alias("findings"), F.sum("row_count").alias("rows_affected")
    ).select(
        F.lit("foreign_key").alias("check"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        "findings",
        "rows_affected",
    )
    ty = types.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("type").alias("check"),
        "table_name",
        "column_name",
        F.col("findings").cast("long"),
        F.col("findings").cast("long").alias("rows_affected"),
    )
    return pk.unionByName(fk).unionByName(ty).select(
        "check",
        "table_name",
        "column_name",
        F.col("findings").cast("long"),
        F.col("rows_affected").cast("long"),
    )


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, {key_column(t)} AS key_value, count(*) AS row_count "
        f"FROM {t} GROUP BY {key_column(t)} HAVING {key_column(t)} IS NULL OR count(*) > 1"
        for t in KEYED_TABLES
    ]
)

CHECK_FOREIGN_KEYS_SQL = _sql_union(
    [
        f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS missing_id, "
        f"count(*) AS row_count FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN "
        f"(SELECT {k} FROM {p} WHERE {k} IS NOT NULL) GROUP BY {col}"
        for c, col, p, k in FOREIGN_KEYS
    ]
)


def _type_sql(table: str) -> list[str]:
    parts = []
    key = key_column(table)
    for (name, column), limit in LENGTH_LIMITS.items():
        if name == table:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, {key} AS row_id, "
                f"'too_long' AS problem FROM (SELECT DISTINCT * FROM {table}) "
                f"WHERE length({column}) > {limit}"
            )
    for (name, column), decimal in DECIMAL_LIMITS.items():
        if name == table:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, {key} AS row_id, "
                f"'out_of_range' AS problem FROM (SELECT DISTINCT * FROM {table}) "
                f"WHERE {column} IS NOT NULL AND TRY_CAST({column} AS {decimal}) IS NULL"
            )
    return parts


CHECK_TYPES_SQL = _sql_union([part for t in KEYED_TABLES for part in _type_sql(t)])

AUDIT_ERP_INTEGRITY_SQL = f"""
WITH pk AS ({CHECK_PRIMARY_KEYS_SQL}),
fk AS ({CHECK_FOREIGN_KEYS_SQL}),
ty AS ({CHECK_TYPES_SQL}),
key_names(table_name, column_name) AS (VALUES {", ".join(f"('{t}', '{key_column(t)}')" for t in KEYED_TABLES)})
SELECT 'primary_key' AS "check", pk.table_name, k.column_name, count(*) AS findings,
       CAST(sum(row_count) AS BIGINT) AS rows_affected
FROM pk JOIN key_names k ON pk.table_name = k.table_name GROUP BY pk.table_name, k.column_name
UNION ALL
SELECT 'foreign_key', child_table, child_column, count(*), CAST(sum(row_count) AS BIGINT)
FROM fk GROUP BY child_table, child_column
UNION ALL
SELECT 'type', table_name, column_name, count(*), count(*) FROM ty GROUP BY table_name, column_name
"""
