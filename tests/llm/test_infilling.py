"""Fill-in-the-middle texts against cutting the whole text with a regular expression."""

import hashlib
import re

import pytest

from starloom.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: none, blank, white space of all kinds, letters of several bytes, and marks of their own.
TEXTS = [None, "", " ", "\n\t", "word", " a\vb\x1cc d \r\n", "tail  ", "été 日本 \U0001F600\U0001F601 fin", "has <M> itself", "<P", "S> <",
         "one two <S", "P> >M< <"] + [f"{'longer text ü ' * 700}{i}" for i in range(6)]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    if doc_id is None:
        return len(units), "plain", None, None, text
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:one], units[one:two], units[two:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_the_regular_expression(spark, texts):
    rows = [(i * len(TEXTS) + k, text) for i in range(12) for k, text in enumerate(TEXTS)] + [(None, "no id"), (3, "same id"), (3, "same id")]
    made = infilling.fill_in_middle(texts(rows), "doc_id", "text")
    found = made.withColumn("back", infilling.restored("rearranged", "form")).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    for row, (doc_id, text) in zip(sorted(found, key=lambda r: (r.doc_id or -1, r.back)), sorted(rows, key=lambda r: (r[0] or -1, r[1] or ""))):
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.rearranged) == expected(doc_id, text)
        assert row.back == (text or "")


@pytest.mark.parametrize("block", [1, 2, 7, 64])
def test_every_place_of_a_text(block):
    text = "éa  bc \U0001F600 d\n\n e f g  日 h "
    index, units = infilling.CutIndex(text.encode(), block), UNIT.findall(text)
    for k in range(len(units) + 1):
        before = "".join(units[:k])
        assert index.after(k) == (len(before.encode()), len(before))


def test_clashing_columns_and_no_rows(spark, texts):
    rows = texts([(1, "x y")]).selectExpr("doc_id", "text", "'old' form", "7 n", "'kept' extra")
    found = infilling.fill_in_middle(rows, "doc_id", "text", rate=100).first()
    assert (found.n, found.extra) == (2, "kept") and found.form in ("spm", "psm")
    assert infilling.fill_in_middle(texts([]), "doc_id", "text").count() == 0
