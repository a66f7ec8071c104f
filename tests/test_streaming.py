import os

from data_folder import data_dir
from helpers import D, rows, table
from pyspark.sql import functions as F

from threadline.plans import assistant
from threadline.sources.sinks import read_table
from threadline.sources.tables import ErpSource
from threadline.streaming import question_stream, runner, sales_stream, supplier_stream


def land(df, folder, name):
    """Adds one file of rows to a landing folder, as an upstream export would."""
    tmp = os.path.join(folder, "_tmp", name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}.parquet"))


def test_ingest_drops_copies_across_batches_and_restarts(spark, scratch_dir):
    src_root = os.path.join(scratch_dir, "landing")
    target = os.path.join(scratch_dir, "erp")
    lines = os.path.join(src_root, "sales_order_items")
    source = ErpSource(spark, src_root)
    land(table(spark, "sales_order_items", [(1, 10, 5, 3), (2, 10, None, None)]), lines, "a")
    land(table(spark, "sales_order_items", [(1, 10, 5, 3), (3, 99, 6, -2)]), lines, "b")
    sales_stream.ingest_sales_items(spark, source, target, max_files_per_trigger=1)
    # A stop, then more lines arrive: a copy of an ingested line and a new one.
    land(table(spark, "sales_order_items", [(2, 10, None, None), (4, 11, 5, 1), (4, 11, 5, 1)]), lines, "c")
    out = sales_stream.ingest_sales_items(spark, source, target, max_files_per_trigger=1)
    assert rows(out) == [(1, 10, 5, 3), (2, 10, None, None), (3, 99, 6, -2), (4, 11, 5, 1)]


def test_monthly_demand_accepts_late_lines(spark, scratch_dir):
    src_root = os.path.join(scratch_dir, "landing")
    target = os.path.join(scratch_dir, "erp")
    table(
        spark, "sales_orders", [(10, 1, D(2024, 3, 5), None, None), (11, 1, D(2023, 1, 9), None, None)]
    ).write.parquet(os.path.join(src_root, "sales_orders.parquet"))
    lines = os.path.join(src_root, "sales_order_items")
    source = ErpSource(spark, src_root)
    land(table(spark, "sales_order_items", [(1, 10, 5, 3), (2, 10, 5, None)]), lines, "a")
    sales_stream.maintain_monthly_demand(spark, source, target)
    land(table(spark, "sales_order_items", [(1, 10, 5, 3), (3, 11, 5, 4), (4, 11, 6, None)]), lines, "b")
    out = sales_stream.maintain_monthly_demand(spark, source, target)
    assert rows(out) == [(5, D(2023, 1, 1), 4), (5, D(2024, 3, 1), 3), (6, D(2023, 1, 1), 0)]


def test_supplier_delays_count_versions_once(spark, scratch_dir):
    src_root = os.path.join(scratch_dir, "landing")
    target = os.path.join(scratch_dir, "erp")
    folder = os.path.join(src_root, "purchase_orders")
    source = ErpSource(spark, src_root)
    row = (1, 7, D(2024, 1, 1), D(2024, 1, 10), None, "Delayed", D(2024, 1, 14))
    land(table(spark, "purchase_orders", [row]), folder, "a")
    supplier_stream.maintain_supplier_delays(spark, source, target)
    newer = (1, 7, D(2024, 1, 1), D(2024, 1, 10), None, "Completed", D(2024, 1, 12))
    land(table(spark, "purchase_orders", [row, newer]), folder, "b")
    out = supplier_stream.maintain_supplier_delays(spark, source, target)
    assert rows(out) == [(7, 3.0)]


def test_question_stream_matches_batch_answers(spark, scratch_dir):
    root = data_dir("sf0.001")
    streamed = question_stream.stream_answer_questions(spark, root, os.path.join(scratch_dir, "q"))
    batch = assistant.answer_questions(spark, root)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    routed = question_stream.stream_classify_questions(spark, root, os.path.join(scratch_dir, "r"))
    assert routed.exceptAll(assistant.extract_order_ids(spark, root)).count() == 0


def test_question_stream_resumes_across_runs(spark, scratch_dir):
    small = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "erp")
    for name in ["products", "inventory", "sales_order_items", "sales_orders", "suppliers",
                 "purchase_orders", "purchase_order_items"]:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    questions = spark.read.parquet(f"{small}/questions.parquet")
    folder = os.path.join(root, "questions")
    parts = questions.randomSplit([1.0, 1.0, 1.0], seed=7)
    land(parts[0], folder, "a")
    land(parts[1], folder, "b")
    target = os.path.join(scratch_dir, "answers")
    source = ErpSource(spark, root)
    question_stream.answer_stream(spark, source, root, target, max_files_per_trigger=1)
    # A stop, then one more file of questions arrives.
    land(parts[2], folder, "c")
    streamed = question_stream.answer_stream(spark, source, root, target, max_files_per_trigger=1)
    batch = assistant.answer_questions(spark, small)
    assert streamed.count() == questions.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_lookups_follow_the_run_date(spark, scratch_dir):
    import datetime as dt

    from threadline.sources.tables import ErpSource
    from threadline.streaming.question_stream import prepare_answer_lookups

    source = ErpSource(spark, data_dir("sf0.001"))
    for day in (dt.date(2025, 1, 1), dt.date(2025, 2, 1)):
        shared, _ = prepare_answer_lookups(spark, source, data_dir("sf0.001"), scratch_dir, day)
        assert any(str(day) in str(row) for row in shared.collect())


def test_replaced_tables_are_whole_during_a_batch(spark, scratch_dir):
    folder, target = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    for i in range(3):
        land(spark.range(10 * i, 10 * i + 10), folder, f"f{i}")
    stream = spark.readStream.schema("id LONG").option("maxFilesPerTrigger", 1).parquet(f"{folder}/*.parquet")
    seen = []

    def look(batch):
        # In the middle of a batch: the table as the batch before left it.
        if seen:
            seen.append(read_table(spark, target, "totals").first().n)
        seen.append(0)
        return batch

    runner.replace_each_batch(stream.groupBy().agg(F.count("*").alias("n")), target, "totals", f"{target}/_checkpoints", look)
    assert seen == [0, 10, 0, 20, 0]
    assert read_table(spark, target, "totals").first().n == 30


def test_old_parts_are_merged_without_a_change_for_readers(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "sums"), "k LONG, n LONG"
    summed = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    read = lambda: runner.read_parts(spark, scratch_dir, "sums", schema)
    assert read().count() == 0
    for batch in range(7):
        spark.createDataFrame([(1, 1), (batch, 2)], schema).coalesce(1).write.parquet(f"{path}/batch_id={batch}")
        before = rows(summed(read()))
        merged = runner.merge_parts(spark, scratch_dir, "sums", schema, summed, most=2)
        assert merged == (batch in (2, 5))
        assert rows(summed(read())) == before
    assert dict(before) == {0: 2, 1: 9, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2}
    # After the second merge: six sums and the last part.
    assert read().count() == 8


def test_a_replayed_batch_keeps_its_part(spark, scratch_dir):
    folder, target = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    land(spark.range(5), folder, "a")
    stream = spark.readStream.schema("id LONG").parquet(f"{folder}/*.parquet")
    for attempt in ("first", "second"):  # a new checkpoint stands for a batch whose end was lost
        runner.write_batch_parts(stream, target, "ids", f"{target}/_{attempt}", lambda rows: rows)
    assert runner.read_parts(spark, target, "ids", "id LONG").count() == 5
