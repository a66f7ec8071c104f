import os
import random

import corpus_pipeline
from pyspark.sql import functions as F

from texts import corpus, frame


def test_each_stage_passes_documents_on(spark):
    rows = corpus(11, 400) + [(None, "no id " * 3, None, None, None), (5, None, None, None, None)]
    docs = frame(spark, rows)
    for name in ("size", "kept", "taken", "others", "epochs"):
        docs = docs.withColumn(name, F.lit(name))
    for start in (docs, docs.limit(0)):
        left, count = start, start.count()
        for name, apply in corpus_pipeline.STAGES[:-1]:
            left = apply(spark, left, "")
            assert left.columns == docs.columns, name
            if name != "source mix":
                assert left.count() <= count
                count = left.count()
        assert corpus_pipeline.STAGES[-1][1](spark, left, "").where("length > 1024").count() == 0


def test_one_of_many_copies_comes_out_of_all_stages(spark):
    rng = random.Random(2)
    usual, rare = "the of and to a in is that it for was on are".split(), ["".join(rng.choices("etaoinsh", k=6)) for _ in range(900)]
    prose = lambda: "\n".join(" ".join(rng.choice(usual if rng.random() < 0.45 else rare) for _ in range(12)) for _ in range(20))
    exact, near = prose(), prose()
    rows = [(i, prose(), "en", "a", 0) for i in range(60)] + [(i, exact, "en", "a", 0) for i in range(100, 130)]
    rows += [(i, near.replace("\n", f" new{i}\n", 1), "en", "a", 0) for i in range(200, 230)]
    left = frame(spark, rows)
    for _, apply in corpus_pipeline.STAGES[:3]:
        left = apply(spark, left, "")
    texts = [r["text"] for r in left.collect()]
    assert texts.count(exact) == 1 and sum(near.split("\n", 1)[1] in x for x in texts) == 1
    packed = corpus_pipeline.STAGES[4][1](spark, corpus_pipeline.STAGES[3][1](spark, left, ""), "")
    assert {r["doc_id"] for r in packed.collect()} >= {100}


def test_whole_run_packs_sequences(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, root).count() > 100
