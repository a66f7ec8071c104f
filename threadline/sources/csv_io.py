"""CSV export and bulk load by position.

Export writes a header row, quotes fields that need it and doubles inner
quotes; NULL is an empty unquoted field.  Load skips the header, binds fields
to an explicit schema by position, reads empty fields and ``\\N`` as NULL and
sets malformed lines aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadline.storage import stage

CORRUPT_COLUMN = "_corrupt_record"


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes ``df`` as one CSV folder with a header row."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _reader(spark: SparkSession, schema: StructType, null_value: str, escape: str = '"'):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", escape)
        .option("nullValue", null_value)
        .option("encoding", "UTF-8")
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    null_value: str = "\\N",
    escape: str = '"',
) -> DataFrame:
    """Loads CSV files by position with an explicit schema; malformed lines fail the read.

    ``escape`` is the character that escapes a quote inside a quoted field:
    ``"`` for doubled quotes (the default) or ``\\`` for backslash escapes.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return _reader(spark, schema, null_value, escape).option("mode", "FAILFAST").csv(path)


def load_csv_with_rejects(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    null_value: str = "\\N",
    escape: str = '"',
) -> tuple[DataFrame, DataFrame]:
    """Loads CSV by position and splits well-formed rows from malformed lines.

    Returns ``(rows, rejected)``; ``rejected`` has the raw text of each
    malformed line in column ``line``.  The files are parsed once into compressed
    columns; what reads ``rejected`` skips the parts in which every line was well-formed.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType())])
    parsed = stage(
        _reader(spark, with_corrupt, null_value, escape)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path),
        "parsed-csv",
    )
    rows = parsed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    rejected = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("line")
    )
    return rows, rejected
