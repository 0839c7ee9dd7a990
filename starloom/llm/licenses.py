"""Finding licence notices by diagonal voting.

The hashes of all pairs of neighbouring words of a document are joined with
those of known notices. A pair at word p of the document and word q of a
notice votes for the diagonal p - q; a notice that stands in the text unchanged
has all its votes on one diagonal, and inserted or missing words move the rest
to a neighbouring one. Diagonals close to each other are merged, and the
places of the notice that they cover together are counted, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.texts import read_documents

#: Phrases whose every place counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Longer notices, which may differ from the text in a few words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-grant",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
}
#: Diagonals at most this far apart are merged.
SLACK = 2
#: The share of a notice's word pairs that must stand in the text.
COVERED = 0.8
#: Word pairs of a notice that are looked for together, one for each bit of a long integer.
MASK = 64
#: Distance in which diagonals are merged, in units that suit notices of every length.
REACH = 10_000

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: str) -> F.Column:
    """The lower-cased words of a text. The Kelvin sign is put aside, as it alone would become an ASCII letter."""
    lower = F.lower(F.replace(F.col(text), F.lit("K"), F.lit("ķ")))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def notice_pairs(notices: DataFrame) -> DataFrame:
    """Hashes of the word pairs of notices, given as rows ``(label, text, phrase)``; repeated rows count once."""
    words = (notices.distinct().withColumn("words", word_array("text")).where("size(words) > 1")
             .select(F.xxhash64("label", "text", "phrase").alias("notice"), "label", "phrase",
                     (F.size("words") - 1).alias("pairs"),
                     F.posexplode(F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("a"),
                                               F.expr("slice(words, 2, size(words))").alias("b"))).alias("at", "both")))
    return words.select("notice", "label", "phrase", "pairs", "at", F.floor(F.col("at") / MASK).alias("part"),
                        F.xxhash64("both.a", "both.b").alias("pair"))


def known_pairs(spark: SparkSession, notices: DataFrame | None) -> DataFrame:
    """The word pairs of all phrases and of the given notices, or else of those known here."""
    known = [(label, text, True) for text, label in PHRASES.items()]
    if notices is None:
        known += [(label, text, False) for text, label in NOTICES.items()]
    fixed = notice_pairs(spark.createDataFrame(known, "label string, text string, phrase boolean"))
    if notices is None:
        return F.broadcast(fixed)
    # Without a hint, as only Spark knows the size of a table that was passed.
    return notice_pairs(notices.select("label", "text", F.lit(False).alias("phrase"))).unionByName(fixed)


def find_licenses(df: DataFrame, text: str, keep: list[str], notices: DataFrame | None = None) -> DataFrame:
    """For each row the columns ``keep``, its word count and the places and labels of licences.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about
    exact phrases; ``labels`` also has notices of which most word pairs were
    found, and ``score`` is the largest share found of any. Null and empty
    texts have no words and no labels. Repeated rows stay apart. Kept columns
    with the name of a result are replaced by it.

    ``notices`` replaces the known notices by a table with ``label`` and
    ``text``, such as whole licence texts. Long ones are found in parts, which
    may stand apart; notices without two words are never found.
    """
    words = df.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), word_array(text).alias("words"))
    # Each word with the next one. The last word has none, and stands for the document itself.
    pairs = words.select("row", "kept", F.posexplode_outer(F.arrays_zip(
        F.col("words").alias("a"), F.expr("slice(words, 2, greatest(size(words), 1))").alias("b"))).alias("place", "both"))
    pairs = pairs.select("row", "place", F.col("both.b").isNull().alias("last"), F.when(F.col("both.b").isNull(), F.col("kept")).alias("kept"),
                         F.when(F.col("both.b").isNotNull(), F.xxhash64("both.a", "both.b")).alias("pair"))
    hits = (pairs.join(known_pairs(df.sparkSession, notices), "pair", "left")
            .where(F.col("notice").isNotNull() | F.col("last")))
    notice = ["row", "notice", "label", "phrase", "pairs"]
    diagonals = (hits.withColumn("diagonal", F.col("place") - F.col("at"))
                 .groupBy(*notice, "part", "diagonal")
                 .agg(F.count("*").alias("votes"), F.bit_or(F.expr(f"shiftleft(1L, at % {MASK})")).alias("covered"),
                      F.max("kept").alias("kept"), F.max("place").alias("last_place")))
    # Neighbouring diagonals of one notice are one place where it stands with small changes.
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    starts = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > SLACK).cast("int"), F.lit(0))
    # As many words can come in between as the pairs that may be missing allow, so a span is about as long as its notice.
    drift = F.greatest(F.lit(1), SLACK * F.floor((1 - COVERED) * F.least("pairs", F.lit(MASK)) + 1e-9))
    near = (Window.partitionBy("row", "notice", "part", "span").orderBy(F.col("diagonal") * F.floor(REACH / drift))
            .rangeBetween(Window.currentRow, REACH))
    exact = F.when(F.col("votes") == F.col("pairs"), F.col("diagonal"))
    spans = (diagonals.withColumn("starts", starts).withColumn("span", F.sum("starts").over(order))
             .withColumn("places", F.bit_count(F.bit_or("covered").over(near)))
             .groupBy(*notice, "part")
             .agg(F.max("places").alias("places"), F.count(exact).alias("exact"), F.min(exact).alias("first_start"),
                  F.max(exact).alias("last_start"), F.max("kept").alias("kept"), F.max("last_place").alias("last_place"))
             .groupBy(*notice)
             .agg((F.sum("places") / F.col("pairs")).alias("share"), F.sum("exact").alias("exact"),
                  F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
                  F.max("kept").alias("kept"), F.max("last_place").alias("last_place")))
    base = F.col("phrase") & (F.col("exact") > 0)
    found = base | ~F.col("phrase") & (F.col("share") >= COVERED)
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    results = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return (spans.groupBy("row").agg(
        F.max("kept").alias("kept"),
        F.coalesce(F.max(F.when(F.col("notice").isNull(), F.col("last_place") + 1)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.when(base, F.col("exact"))), F.lit(0)).cast("bigint").alias("n_base"),
        F.min(F.when(base, F.col("first_start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("last_start"))).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))
        .select(*[F.col(f"kept.`{c}`") for c in keep if c not in results], *results))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(read_documents(spark, folder).select("doc_id", "text"), "text", ["doc_id"])
