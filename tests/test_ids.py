from pyspark.sql import functions as F

from threadline.functions.ids import assign_ids, place_in_ranges


def test_ids_consecutive_with_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [(None, 5), (3, 2), (3, 2), (1, 9), (None, 1), (2**40, 0)], "k BIGINT, v BIGINT"
    )
    got = assign_ids(df, "id", F.lit(100), ["k", "v"], n_ranges=4).orderBy("id").collect()
    assert [r.id for r in got] == list(range(100, 106))
    keys = [(r.k, r.v) for r in got]
    assert keys == [(None, 1), (None, 5), (1, 9), (3, 2), (3, 2), (2**40, 0)]


def test_ids_single_row_and_empty(spark):
    one = spark.createDataFrame([(7, 1)], "k BIGINT, v BIGINT")
    assert [r.id for r in assign_ids(one, "id", F.lit(1), ["k", "v"]).collect()] == [1]
    empty = spark.createDataFrame([], "k BIGINT, v BIGINT")
    assert assign_ids(empty, "id", F.lit(1), ["k", "v"]).count() == 0


def test_clustered_and_repeated_values_spread_over_ranges(spark):
    far = spark.range(20).select((F.col("id") * 10**12).alias("k"), F.lit(1).alias("v"))
    hot = spark.range(8000).select(F.lit(7).cast("long").alias("k"), F.lit(3).alias("v"))
    near = spark.range(8000).select((F.col("id") % 50).alias("k"), F.col("id").cast("int").alias("v"))
    df = far.union(hot).union(near)
    sizes = [r["count"] for r in place_in_ranges(df, ["k", "v"], 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 16020 / 8
    got = assign_ids(df, "id", F.lit(1), ["k", "v"], 8).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 16021))
    assert [(r.k, r.v) for r in got] == sorted((r.k, r.v) for r in df.collect())
