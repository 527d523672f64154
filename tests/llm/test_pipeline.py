import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sockmetrics.llm import queries


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_stage_keeps_whole_rows(spark, data_root, name):
    tables = os.path.join(data_root, name)
    docs = queries.read(spark, tables, "documents")
    columns = docs.columns
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == columns, stage_name
        assert not Counter(map(tuple, kept.collect())) - Counter(map(tuple, docs.collect())), stage_name
        docs = kept.checkpoint()
    assert docs.count() > 0.5 * queries.read(spark, tables, "documents").count()
    assert corpus_pipeline.run(spark, tables).count() == docs.count()


def test_empty_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = queries.read(spark, tables, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name


def test_columns_of_the_documents_pass_every_stage_unchanged(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = queries.read(spark, tables, "documents").withColumns({
        "quality": F.lit("mine"), "Toxic": F.lit(7), "Score": F.col("doc_id") * 2, "n_words": F.lit(None).cast("string"), "accepted": F.lit(False)})
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).collect()
        assert kept and all(r == before[r["doc_id"]] for r in kept), name
