"""Language models: proper probabilities, code lengths against a plain walk down the contexts, and held-out accuracy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import languages

# Made-up syllables that stand for two languages.
SYLLABLES = {"aa": ["ta", "ri", "mo", "en", "lé"], "bb": ["sch", "ung", "ei", "ta", "ß"]}


def text(language: str, seed: int, words: int = 40) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, text(name, i), name) for name in SYLLABLES for i in range(30)] + [(98, None, "aa"), (99, "no label", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return languages.learn(labelled, "text", "lang")


def plain_bits(texts: list[str], wanted: str) -> float:
    """Bits of a text: for each byte from the longest context down, with exclusion; probabilities from plain counts."""
    counts: dict[bytes, dict[int, int]] = {}
    fold = lambda t: b" ".join(t.encode().translate(languages.FOLDED).split())
    for raw in map(fold, texts):
        padded = b"    " + raw
        for i in range(4, len(padded)):
            for size in range(5):
                after = counts.setdefault(padded[i - size:i], {})
                after[padded[i]] = after.get(padded[i], 0) + 1

    def chance(context: bytes | None, byte: int) -> float:
        if context is None:
            return 1 / 256
        shorter = context[1:] if context else None
        after = counts.get(context)
        if not after:
            return chance(shorter, byte)
        whole = sum(after.values()) + len(after)
        if byte in after:
            return after[byte] / whole
        return len(after) / whole * chance(shorter, byte) / (1 - sum(chance(shorter, b) for b in after))

    padded = b"    " + fold(wanted)
    assert math.isclose(sum(chance(padded[:4], b) for b in range(256)), 1)
    return -sum(math.log2(chance(padded[i - 4:i], padded[i])) for i in range(4, len(padded)))


def test_code_lengths_equal_a_plain_walk(model):
    wanted = ["Tari mo, xyz schung é!", text("aa", 500, 9), "?"]
    found = model.code_lengths([t.encode() for t in wanted])
    for row, name in zip(found, model.names):
        for bits, one in zip(row, wanted):
            assert bits == pytest.approx(plain_bits([text(name, i) for i in range(30)], one), rel=1e-5)


def test_bytes_after_any_context_sum_to_one(spark, labelled):
    counts = languages.byte_counts(labelled.where("lang = 'bb'"), "text", "lang").toPandas()
    # Only some strings of each length are kept, as for a bounded model.
    kept = {k: rows.nlargest(40, ["n", "gram"]).sort_values("gram") for k, rows in counts.groupby("size")}
    tree = languages.ContextTree({k: (rows.gram.to_numpy(np.uint64), rows.n.to_numpy()) for k, rows in kept.items()})
    for context in (b"    ", b"unge", b"schu", b"zzzz", b" ta "):
        grams = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context, "big") << 8)
        assert tree.probability(grams, 5).sum() == pytest.approx(1)


def test_held_out_texts(spark, texts, model):
    rows = texts((i, text(("aa", "bb")[i % 2], 1000 + i, 6)) for i in range(80))
    found = languages.identify(rows, "text", model).collect()
    assert sum(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in found) >= 78
    assert all(0.5 <= r.score <= 1 for r in found)


def test_odd_texts(spark, texts, model):
    rows = texts([(1, None), (2, ""), (3, "12 %"), (4, "日本語"), (5, "tari" * 150_000), (5, "tari" * 150_000)])
    clashing = rows.withColumn("lang_pred", F.lit("old")).withColumn("extra", F.lit(7))
    found = sorted((r.doc_id, r.lang_pred, r.extra) for r in languages.identify(clashing, "text", model).collect())
    assert found[:3] == [(1, "und", 7), (2, "und", 7), (3, "und", 7)]
    assert found[3][1] in ("aa", "bb") and found[4] == found[5] == (5, "aa", 7)
    unlearnt = languages.learn(rows.withColumn("lang", F.lit(None).cast("string")), "text", "lang")
    assert {(r.lang_pred, r.score) for r in languages.identify(rows, "text", unlearnt).collect()} == {("und", 0.0)}
    assert languages.identify(texts([]), "text", model).count() == 0


def test_few_languages_and_entries(labelled):
    small = languages.learn(labelled, "text", "lang", languages=1, entries=10)
    assert small.names == ["aa"] and all(len(grams) <= 10 for grams, _ in small.bits.values())
