"""Integrity reports, the combined audit, and the typed load of the raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadline.operators import checks
from threadline.operators.key_filter import key_filter, mark_keys
from threadline.plans import run_date
from threadline.storage import job_folder, materialize, stage
from threadline.schemas import (
    ERP_TABLES,
    KEYED_TABLES,
    LENGTH_LIMITS,
    TYPED_OVERRIDES,
    key_column,
    column_names,
    typed_schema,
)
from threadline.sources.sinks import (
    overwrite_table,
    pad_for_insert,
    read_table,
)
from threadline.sources.tables import ErpSource

AUDIT_SCHEMA = (
    "audit_date DATE, check STRING, table_name STRING, column_name STRING, "
    "key_value BIGINT, row_count BIGINT, problem STRING"
)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    src = ErpSource(spark, root)
    return {name: src.table(name) for name in KEYED_TABLES}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated keys in the keyed tables."""
    return checks.check_primary_keys(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child values without a parent row, per declared reference."""
    return checks.check_foreign_keys(_tables(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Values that break a declared length or decimal range."""
    return checks.check_types(_tables(spark, root))


def audit_erp_integrity(
    spark: SparkSession, root: str, target: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Runs all three checks once, saves the detailed findings under the run date
    ``as_of`` (``integrity_findings/audit_date=...``), and returns one summary row per
    (check, table_name, column_name)."""
    as_of = as_of or run_date()
    folder = job_folder(spark, "integrity-audit", target)
    tables = _tables(spark, root)
    plans = [checks.check_primary_keys, checks.check_foreign_keys, checks.check_types]
    # The three checks are independent jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=3) as pool:
        primary, foreign, types = pool.map(lambda check: materialize(check(tables)), plans)
    stamp = F.lit(as_of).cast("date").alias("audit_date")
    detail = (
        primary.select(
            stamp,
            F.lit("primary_key").alias("check"),
            "table_name",
            F.lit(None).cast("string").alias("column_name"),
            "key_value",
            "row_count",
            F.lit(None).cast("string").alias("problem"),
        )
        .unionByName(
            foreign.select(
                stamp,
                F.lit("foreign_key").alias("check"),
                F.col("child_table").alias("table_name"),
                F.col("child_column").alias("column_name"),
                F.col("missing_id").alias("key_value"),
                "row_count",
                F.lit(None).cast("string").alias("problem"),
            )
        )
        .unionByName(
            types.select(
                stamp,
                F.lit("type").alias("check"),
                "table_name",
                "column_name",
                F.col("row_id").alias("key_value"),
                F.lit(1).cast("long").alias("row_count"),
                "problem",
            )
        )
    )
    # One partition per run date: a rerun on the same date replaces its own
    # findings and leaves other dates untouched.
    dated_detail = pad_for_insert(detail, StructType.fromDDL(AUDIT_SCHEMA)).drop("audit_date")
    overwrite_table(dated_detail, folder, f"integrity_findings/audit_date={as_of.isoformat()}")
    return checks.audit_summary(primary, foreign, types)


def distinct_with_copies(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``_copies``, their number of exact repeats.

    Copies collapse in a map-side partial aggregate over the whole row, so
    even a row repeated a huge number of times never lands whole in one task.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_keys(distinct: DataFrame, table: str) -> DataFrame:
    """Keys of ``table`` that several different rows hold, in the one column ``_repeated``."""
    key = F.col(key_column(table)).alias("_repeated")
    counts = distinct.select(key).where(F.col("_repeated").isNotNull()).groupBy("_repeated").count()
    return counts.where(F.col("count") > 1).select("_repeated")


def shared_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys that come more than once in their table, as copies or versions: ``_table`` and ``_key``.

    The keys of all tables are counted together, in one exchange.  Hardly any key repeats, so they are
    dealt first, over as many tasks as read them, and no task has to hold more than its share.
    """
    keys = [
        raw.select(F.lit(table).alias("_table"), F.col(key_column(table)).alias("_key"))
        for table, raw in tables.items()
    ]
    every = reduce(DataFrame.unionByName, keys).where("_key IS NOT NULL")
    dealt = every.repartition(every.rdd.getNumPartitions(), "_table", "_key")
    counts = dealt.groupBy("_table", "_key").count()
    return counts.where("count > 1").select("_table", "_key")


def split_raw(raw: DataFrame, table: str, shared: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Raw rows that can be loaded as they are, and those that must be looked at more closely.

    ``shared`` is the filter of the table's ``shared_keys``, or None when it has none.  Rows that may hold
    one of them are in the second part, and so are rows without a key and rows with a bad value.
    """
    key = key_column(table)
    sound = reduce(lambda a, b: a & b, [r.isNull() for r in value_reasons(table)], F.col(key).isNotNull())
    if shared is None:
        return raw.where(sound), raw.where(~sound)
    marked = mark_keys(raw, key, shared, "_shared")
    alone = ~F.col("_shared") & sound
    return marked.where(alone).drop("_shared"), marked.where(~alone).drop("_shared")


def value_reasons(table: str) -> list[Column]:
    """For each declared type and length of ``table``, the reason to reject a row, or NULL."""
    reasons = []
    for column, dtype in TYPED_OVERRIDES.get(table, {}).items():
        reasons.append(
            F.when(
                F.col(column).isNotNull() & F.col(column).try_cast(dtype).isNull(),
                F.lit(f"type:{column}"),
            )
        )
    for (name, column), limit in LENGTH_LIMITS.items():
        if name == table:
            reasons.append(F.when(F.length(column) > limit, F.lit(f"too_long:{column}")))
    return reasons


def annotate_distinct(distinct: DataFrame, table: str, repeated: DataFrame | None) -> DataFrame:
    """Adds ``_reason`` ('' when none) to distinct rows of ``table``, given its ``repeated_keys`` if any.

    Few keys are repeated in most tables.  When ``repeated`` is staged, Spark knows that it is small
    and sends it to the rows instead of shuffling them; a long list is joined by key, where adaptive
    execution can split a key that holds many versions.
    """
    key = key_column(table)
    columns = [c for c in distinct.columns if c != "_copies"]
    if repeated is None:
        annotated = distinct.withColumn("_repeated", F.lit(None))
    else:
        annotated = distinct.join(repeated, F.col(key) == F.col("_repeated"), "left")
    reasons = [
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("_repeated").isNotNull(), F.lit("duplicate_key")),
        *value_reasons(table),
    ]
    return annotated.select(
        *columns,
        "_copies",
        F.concat_ws(",", F.array_compact(F.array(*reasons))).alias("_reason"),
    )


def annotate_raw(raw: DataFrame, table: str) -> DataFrame:
    """Distinct raw rows with their copy count and rejection reasons ('' when none)."""
    distinct = distinct_with_copies(raw)
    return annotate_distinct(distinct, table, repeated_keys(distinct, table))


def typed_columns(table: str) -> list:
    """Raw columns cast to the stored types (unrounded numbers rounded half up)."""
    overrides = TYPED_OVERRIDES.get(table, {})
    return [
        F.col(c).try_cast(overrides[c]).alias(c) if c in overrides else F.col(c)
        for c in column_names(table)
    ]


def _load_one(raw: DataFrame, shared: DataFrame | None, folder: str, table: str):
    rejected = F.col("_reason") != ""
    # Rows are shuffled and staged only when another row may have their key or when
    # they are to be rejected.  Counts are observed while the typed table is written,
    # so the summary needs no further pass.
    alone, others = split_raw(raw, table, shared)
    distinct = stage(distinct_with_copies(others), f"distinct-{table}")
    repeated = None
    if shared is not None:
        repeated = stage(repeated_keys(distinct, table), f"repeated-{table}")
    counts = Observation(f"load-{table}")
    loadable = alone.withColumns({"_copies": F.lit(1).cast("long"), "_reason": F.lit("")})
    annotated = loadable.unionByName(annotate_distinct(distinct, table, repeated)).observe(
        counts,
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeats_dropped"),
        F.count(F.when(rejected, 1)).cast("long").alias("rows_rejected"),
        F.count(F.when(~rejected, 1)).cast("long").alias("rows_loaded"),
    )
    schema = typed_schema(table)
    overwrite_table(annotated.where(~rejected).select(*typed_columns(table)), folder, table, schema)
    quarantined = annotate_distinct(distinct, table, repeated).where(rejected).select(
        F.lit(table).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*column_names(table))).alias("row"),
        F.col("_copies").alias("copies"),
    )
    return quarantined, (table, counts.get)


SUMMARY_SCHEMA = (
    "table_name STRING, rows_read BIGINT, repeats_dropped BIGINT, rows_rejected BIGINT, "
    "rows_loaded BIGINT"
)


def load_erp_tables(
    spark: SparkSession, root: str, target: str | None = None, parallel_tables: int = 12
) -> DataFrame:
    """Loads the twelve raw tables into typed tables under ``target``.

    Exact repeated rows load once.  A distinct row is quarantined when a value
    breaks its declared type or length, its key is NULL, or another different
    row has the same key.  Typed tables and the quarantine table are replaced
    on every run, so a rerun after a stop leaves the same tables.  The tables
    are independent, so up to ``parallel_tables`` loads run as concurrent Spark
    jobs.  Returns one row per table with rows_read, repeats_dropped,
    rows_rejected and rows_loaded (four counts per table, observed while the
    rows are staged).
    """
    folder = job_folder(spark, "erp-load", target)
    src = ErpSource(spark, root)
    tables = {name: src.table(name) for name in ERP_TABLES}
    filters = stage(key_filter(shared_keys(tables), "_key", "_table"), "shared-keys")
    # In most tables all keys differ, so that rows need no comparison at all.
    shared = {
        r["_table"]: filters.where(F.col("_table") == r["_table"])
        for r in filters.select("_table").distinct().collect()
    }
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        results = list(pool.map(lambda t: _load_one(tables[t], shared.get(t), folder, t), ERP_TABLES))
    quarantined = reduce(DataFrame.unionByName, [q for q, _ in results])
    overwrite_table(quarantined, folder, "quarantine")
    summary = [
        (table, c["rows_read"], c["repeats_dropped"], c["rows_rejected"], c["rows_loaded"])
        for table, c in [(t, counts) for _, (t, counts) in results]
    ]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def read_loaded(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_table(spark, folder, table, typed_schema(table))


def _load_sql(table: str) -> str:
    key = key_column(table)
    cols = column_names(table)
    bad = [f"{key} IS NULL", "versions > 1"]
    for column, dtype in TYPED_OVERRIDES.get(table, {}).items():
        bad.append(f"({column} IS NOT NULL AND TRY_CAST({column} AS {dtype}) IS NULL)")
    for (name, column), limit in LENGTH_LIMITS.items():
        if name == table:
            bad.append(f"coalesce(length({column}) > {limit}, false)")
    return f"""SELECT '{table}' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read,
       CAST(sum(copies - 1) AS BIGINT) AS repeats_dropped,
       count(*) FILTER (WHERE {' OR '.join(bad)}) AS rows_rejected,
       count(*) FILTER (WHERE NOT ({' OR '.join(bad)})) AS rows_loaded
FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS versions
      FROM (SELECT {', '.join(cols)}, count(*) AS copies FROM {table} GROUP BY ALL))"""


LOAD_ERP_TABLES_SQL = "\nUNION ALL\n".join(_load_sql(t) for t in ERP_TABLES)
