"""Cleaning a collection of documents for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns the same
columns; the last one returns token ids. ``run`` writes every stage's result to
the shared folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, decontamination, passages, similarity, toxicity
from starloom.llm.texts import read_documents
from starloom.session import new_run_folder


#: Repeated passages from this length on are cut, in bytes. Fifty words of prose rarely take less.
PASSAGE_BYTES = 200


def with_own_names(docs: DataFrame) -> DataFrame:
    """Rename all columns but id and text, so that no column that an operator adds can clash with them."""
    return docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(f"_own_{c}") for c in docs.columns if c not in ("doc_id", "text")])


def with_old_names(renamed: DataFrame, docs: DataFrame, *more: str) -> DataFrame:
    """The columns of ``docs`` under their old names, and ``more``, which replace those of equal name."""
    return renamed.select(*[F.col(c if c in ("doc_id", "text") else f"`_own_{c}`").alias(c) for c in docs.columns if c not in more], *more)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model learnt from the labelled ones."""
    labels = read_documents(spark, sf_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.score(with_own_names(docs), "text", toxicity.learn(docs, labels), "toxicity")
    return with_old_names(scored.where("toxicity < 0.5"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each class of near duplicates."""
    return with_old_names(similarity.drop_near_duplicates(with_own_names(docs)), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that occur elsewhere out of the texts; no document goes.

    A character that is cut through goes as a whole. Null texts stay null.
    """
    marked = with_own_names(docs).withColumn("null_text", F.col("text").isNull())
    kept = passages.remove_repeats(marked, "doc_id", "text", "kept", PASSAGE_BYTES, whole_characters=True)
    changed = kept.withColumn("text", F.when(~F.col("null_text"), F.col("kept").cast("string")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("_own_n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_own_n_chars"))
                                     .cast(docs.schema["n_chars"].dataType))
    return with_old_names(changed, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_leaks(with_own_names(docs), "text", read_documents(spark, sf_dir, "benchmark"))
    return with_old_names(found.where(F.size("hit_words") == 0), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``text`` is what the ids decode to, which equals the text that went in.

    The documents' own columns ``token_ids`` and ``n_tokens``, if any, are replaced.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(with_own_names(docs), "text", path, drop=("text",))
    decoded = bpe.decode(encoded, "token_ids", path, out="text")
    return with_old_names(decoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")), docs, "token_ids", "n_tokens")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the tokenized result."""
    docs, folder = read_documents(spark, sf_dir), new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
