import os

from helpers import rows, table

from threadline.sources.tables import ErpSource, path_exists


def test_file_and_folder_tables(spark, scratch_dir):
    table(spark, "customers", [(1, "a", "North")]).coalesce(1).write.parquet(
        os.path.join(scratch_dir, "folder_form", "customers")
    )
    single = os.path.join(scratch_dir, "file_form")
    os.makedirs(single)
    part = [f for f in os.listdir(os.path.join(scratch_dir, "folder_form", "customers")) if f.endswith(".parquet")][0]
    with open(os.path.join(scratch_dir, "folder_form", "customers", part), "rb") as src, open(
        os.path.join(single, "customers.parquet"), "wb"
    ) as dst:
        dst.write(src.read())
    for root in (os.path.join(scratch_dir, "folder_form"), single):
        source = ErpSource(spark, root)
        assert rows(source.customers) == [(1, "a", "North")]
        assert source.customers.schema.fieldNames() == ["customer_id", "customer_name", "region"]
    assert ErpSource(spark, single).path("customers").endswith("customers.parquet")
    assert not path_exists(spark, os.path.join(scratch_dir, "missing"))


def test_single_file_streams(spark, scratch_dir):
    root = os.path.join(scratch_dir, "erp")
    table(spark, "questions", [(1, "hello", None)]).coalesce(1).write.parquet(os.path.join(root, "q"))
    part = [f for f in os.listdir(os.path.join(root, "q")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(root, "q", part), os.path.join(root, "questions.parquet"))
    stream = ErpSource(spark, root).stream("questions")
    query = stream.writeStream.format("memory").queryName("single_file_questions").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [tuple(r) for r in spark.table("single_file_questions").collect()] == [(1, "hello", None)]
