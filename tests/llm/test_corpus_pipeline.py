"""The pipeline over a small table of made-up documents, with insults, copies and a benchmark passage planted in it."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, score double, weight string, copy int, bucket int, others string"


def test_each_stage_drops_what_it_should_and_keeps_all_columns(spark, scratch):
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefgilmnorstu") for _ in range(r.randint(3, 8)))
    text = lambda: " ".join(word() for _ in range(60))
    insult = " you stupid idiot"  # made up for the test
    clean = [(i, text()) for i in range(40)]
    toxic = [(100 + i, text() + insult) for i in range(20)]
    item = text()
    copies, leak, odd = [(200, clean[3][1]), (201, clean[5][1] + " end")], [(300, f"{text()} {item}")], [(400, None), (401, ""), (None, text())]
    rows = [(i, t, "web", 0.5, "w", 1, 2, "o") for i, t in clean + toxic + copies + leak + odd]
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 1, 1) for i, _ in toxic]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        kept.append({x.doc_id for x in docs.select("doc_id").collect()})
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.schema.simpleString() == spark.read.parquet(f"{scratch}/documents.parquet").schema.simpleString()
    whole = {i for i, _ in clean + odd}
    assert kept == [whole | {200, 201, 300}, whole | {300}, whole, whole, whole]
