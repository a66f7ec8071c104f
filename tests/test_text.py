import unicodedata

from pyspark.sql import functions as F

from threadline.functions.text import (
    all_digits_number,
    contains_word,
    first_number,
    fold_name,
)


def _fold(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "name STRING")
    return [r[0] for r in df.select(fold_name(F.col("name"))).collect()]


def test_fold_name_matches_python_nfd(spark):
    names = ["Crêpe", "CREPE", " crêpe ", "Ångström", "Łódź", "한국", None]

    def expected(v):
        if v is None:
            return None
        stripped = "".join(
            c for c in unicodedata.normalize("NFD", v) if not unicodedata.category(c).startswith("M")
        )
        return stripped.lower()

    assert _fold(spark, names) == [expected(v) for v in names]
    assert _fold(spark, ["Crêpe", "CREPE"]) == ["crepe", "crepe"]


def test_digit_extraction(spark):
    df = spark.createDataFrame(
        [("PO ٤٢ and 7",), ("no digits",), ("x" + "9" * 25,), ("0000000000000000000000012",)],
        "q STRING",
    )
    got = [tuple(r) for r in df.select(all_digits_number(F.col("q")), first_number(F.col("q"))).collect()]
    assert got == [(427, 42), (None, None), (None, None), (12, 12)]


def test_whole_word_test(spark):
    df = spark.createDataFrame([("po-12",), ("report",), ("POs",), ("a po",)], "q STRING")
    got = [r[0] for r in df.select(contains_word(F.lower(F.col("q")), "po")).collect()]
    assert got == [True, False, False, True]
