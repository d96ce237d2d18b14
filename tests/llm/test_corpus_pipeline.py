"""The corpus pipeline stage by stage, and columns that carry an operator's internal names.

All documents here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripwright.llm.decontamination import find_overlaps
from tripwright.llm.mixing import mix_sources
from tripwright.llm.pii import find_personal_data
from tripwright.llm.simhash import drop_near_duplicates

PASSAGE = "what is the name of the river that flows through the old town of the north"
# The number a text is made from decides its words, so two texts share few of them.
STORY = lambda n: "the man and the dog went to see what is in the " + " ".join(f"w{n}x{k * k % 97}" for k in range(70)) + " end of it."
TEXTS = {
    1: STORY(1),
    2: STORY(1) + " ",
    3: STORY(3),
    4: STORY(4) + " " + PASSAGE,
    5: STORY(5) + " Write to a.b@x.example now.",
    6: "too short",
    7: None,
    8: STORY(8),
}


@pytest.fixture()
def folder(spark, tmp_root):
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    return tmp_root


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left[name] = {r.doc_id for r in docs.collect()}
        if name != "source_mix":
            assert docs.schema.names == before.schema.names
        if name == "personal_data":
            masked = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert left["quality_rules"] == {1, 2, 3, 4, 5, 8}
    assert left["near_duplicates"] == {1, 3, 4, 5, 8}
    assert left["decontamination"] == left["personal_data"] == {1, 3, 5, 8}
    assert masked[5][0] == TEXTS[5].replace("a.b@x.example", "<email>") and masked[5][1] == len(masked[5][0])
    assert masked[1][0] == TEXTS[1]
    assert left["source_mix"] <= {1, 3, 5, 8} and docs.where("taken <= 0 OR taken > 3 * size").isEmpty()


def test_the_whole_pipeline(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.collect()} <= {1, 3, 5, 8} and mixed.count() > 0
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{folder}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{folder}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


def test_columns_with_internal_names_come_back_unchanged(spark, folder):
    names = ["_content", "_shard", "_text_hash", "_key", "_found", "_id", "_source", "_end", "_hit_id"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    for result in (mix_sources(docs), find_overlaps(docs, items), find_personal_data(docs), drop_near_duplicates(docs)):
        for row in result.select("doc_id", *names).collect():
            assert list(row)[1:] == [f"{n}{row.doc_id}" for n in names]
