"""Spelling variants against comparing every two words, letter by letter."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """All strings one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def expected(counts: dict[str, int]) -> set[tuple]:
    letters, best, near = sorted(set("".join(counts))), {}, {}
    for word, n in counts.items():
        found = edits(word, letters) & counts.keys()
        near[word] = len(found)
        first = min(found, key=lambda w: (-counts[w], w), default=None)
        best[word] = first if first and counts[first] >= 10 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while best[root]:
            root = best[root]
        rows.add((word, best[word], root, n, near[word], counts.get(best[word])))
    return rows


def made_up_words() -> dict[str, int]:
    """Random words with many variants of one to three edits, long runs of one letter, and letters outside ASCII."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=7)) for _ in range(300)} | {"a" * k for k in range(5, 12)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    for _ in range(60):
        word = "".join(rng.choices("abcdefgß", k=rng.randrange(8, 40)))
        for _ in range(6):
            words.add(word)
            word = rng.choice(sorted(edits(word, "aß")))
    return {word: rng.choice([2, 3, 20, 30, 300, 5000]) for word in sorted(words)}


@pytest.mark.parametrize("crowded", [spelling.CROWDED, 3])
def test_variants_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == expected(counts)


def test_counts_of_words_in_odd_texts(texts):
    rows = texts([(1, None), (2, ""), (None, "Variant VARIANT variant, éVariant"), (3, "İstanbul short"), (3, "aaaaaaa-aaaaaaa Àaaaaaaa")])
    found = spelling.count_words(spelling.running_words(rows.withColumn("word", F.lit("kept out")), "doc_id", "text"))
    assert {tuple(r) for r in found.collect()} == {("variant", 3), ("aaaaaaa", 2)}


def test_no_words(spark):
    none = spelling.group_variants(spark.createDataFrame([], "word string, n bigint"))
    assert none.count() == 0 and none.columns == ["word", "form", "root", "n", "n_near", "form_n"]
