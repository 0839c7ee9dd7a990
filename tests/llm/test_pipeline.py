"""The stages of the document pipeline, one by one and together, on made-up documents and on the sample."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from test_texts import ODD, prose

#: Columns that operators add as well.
CLASHING = {"n_words": 1, "n_bytes": 2, "n_tokens": 3, "labels": 4, "toxicity": 5, "kept": 6}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A collection with labels and a benchmark; "zorgvex" stands for an insult."""
    path = str(tmp_path_factory.mktemp("collection"))
    toxic = [(1000 + i, prose(i, 30) + " zorgvex zorgvexing " * (i % 2) + prose(i + 500, 30)) for i in range(120)]
    leak = prose(9071, 20)
    rows = ODD + toxic + [(10, prose(9060, 120)), (11, prose(9060, 120) + " end"), (12, prose(9061, 90) + " " + prose(9062, 51) + " " + prose(9063, 90)),
                          (13, prose(9064, 90) + " " + prose(9062, 51) + " " + prose(9065, 90)), (14, prose(9066, 60) + leak + " " + prose(9067, 60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text"))
    docs.withColumns({name: F.lit(value) for name, value in CLASHING.items()}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 2)) for i, _ in toxic], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("leak", leak), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def check_columns(found, docs):
    assert found.columns == docs.columns and found.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    rows = found.collect()
    assert all(row[name] == value for row in rows for name, value in CLASHING.items())
    return {row.doc_id: row.text for row in rows}


def test_toxic_documents_go(spark, docs, folder):
    found = check_columns(corpus_pipeline.reject_toxic(spark, docs, folder), docs)
    assert {10, 11, 12, 13, 14, 1, 2, 3} <= found.keys()
    assert sum(i in found for i in range(1001, 1120, 2)) <= 3 and sum(i in found for i in range(1000, 1120, 2)) >= 57


def test_one_near_duplicate_stays(spark, docs, folder):
    found = check_columns(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder), docs)
    assert 10 in found and 11 not in found and {1, 2, 3, 12, 13, 14} <= found.keys()


def test_a_passage_of_51_words_is_cut(spark, docs, folder):
    some = docs.where("doc_id is null or doc_id in (1, 2, 3, 10, 12, 13)")
    before, found = {r.doc_id: r.text for r in some.collect()}, check_columns(corpus_pipeline.cut_repeated_passages(spark, some, folder), some)
    # The spaces around it repeat as well, and perhaps a letter or two.
    for i, ahead, behind in ((12, prose(9061, 90), prose(9063, 90)), (13, prose(9064, 90), prose(9065, 90))):
        assert found[i].startswith(ahead[:-3]) and found[i].endswith(behind[3:]) and len(found[i]) <= len(ahead + behind)
    assert {k: v for k, v in found.items() if k not in (12, 13)} == {k: v for k, v in before.items() if k not in (12, 13)}


def test_leaks_go(spark, docs, folder):
    found = check_columns(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder), docs)
    assert 14 not in found and len(found) == len({r.doc_id for r in docs.select("doc_id").collect()}) - 1


def test_tokens_keep_texts(spark, docs, folder):
    found = {r.doc_id: r for r in corpus_pipeline.tokenize(spark, docs, folder).collect()}
    assert found[10].text == prose(9060, 120) and found[10].n_tokens == len(found[10].token_ids) // 4 > 0
    assert found[10].n_words == CLASHING["n_words"] and found[1].n_tokens == 0


def test_the_whole_pipeline(spark, folder):
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert {10, 12, 13} <= found.keys() and not {11, 14} & found.keys()
    assert prose(9062, 51) not in found[12] + found[13]


def test_no_documents(spark, docs, folder):
    none = spark.createDataFrame([], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
