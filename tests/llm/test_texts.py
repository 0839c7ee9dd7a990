"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import bpe, chat, decontamination, extraction, licenses, passages, sharding, similarity, topk, toxicity
from starloom.llm.texts import words_of

ODD = [(1, None), (2, ""), (3, "  \n"), (None, "a text without an id"), (4, "Ünïcode – “quotes” 日本語 \U0001F600"), (4, "same id again")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "en", "su", "lé", "k"]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_public_library(texts, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    # Made-up control strings and contractions.
    rows = [*ODD, (5, "it's we'll  x'dog 'sure\n's <|endoftext|> \t end "), (6, "ab" * 3000), (7, prose(1, 900))]
    out = bpe.decode(bpe.encode(texts(rows), "text", tokenizer_file), "token_ids", tokenizer_file).collect()
    assert len(out) == len(rows)
    for row in out:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == (row.text or "")


def test_long_words_that_differ_only_in_the_order_of_late_characters(texts, tokenizer_file):
    # Table borders whose last corners stand in different columns, and runs of mixed white space.
    rows = [(i, "+" + "-" * (70 + i) + "+" + "-" * (20 - i) + "+") for i in range(5)]
    rows += [(10 + i, "\n" * (80 + i) + "\t" + "\n" * (9 - i)) for i in range(5)]
    out = bpe.decode(bpe.encode(texts(rows).coalesce(1), "text", tokenizer_file), "token_ids", tokenizer_file)
    assert {r.doc_id: r.decoded for r in out.collect()} == dict(rows)


def test_bpe_on_an_empty_table(texts, tokenizer_file):
    assert bpe.encode(texts([]), "text", tokenizer_file).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_leaks_equal_brute_force(spark, texts, block_bytes):
    passage = prose(2, 30)
    items = [("b", passage), ("a", "short item"), (None, prose(3, 11)), ("none", "?!"), ("null", None)]
    rows = [*ODD, (5, "x " + passage.upper() + " y"), (6, "a SHORT, item; short item"), (7, passage[:60]), (8, prose(3, 11) * 2)]
    windows = {}
    for name, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(name or "")
    found = decontamination.find_leaks(texts(rows), "text", spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    for row in found.collect():
        words, hit, leaked = words_of(row.text), set(), set()
        for i in range(len(words)):
            for window, names in windows.items():
                if tuple(words[i:i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    leaked |= names
        assert (row.n_words, row.hit_words, row.leaked_items) == (len(words), sorted(hit), sorted(leaked))


def test_no_benchmark_items(spark, texts):
    found = decontamination.find_leaks(texts(ODD), "text", spark.createDataFrame([], "item_id string, text string"))
    assert all(not row.hit_words for row in found.collect())


def test_page_text_follows_the_host(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="box-{0}"><h1>Head &amp; {0}</h1><p>First  line of '
            'the text {0}<p>Second <b>bold line</b></div><div class="comments"><p>{1}</p></div><footer>f</footer></body>')
    rows = [(i, "http://a.example/x", page.format(i, "a very long reader comment " * (9 if i == 3 else 1))) for i in range(5)]
    rows += [(10, None, page.format(1, "")), (11, "http://a.example/x", None), (12, "http://b.example", ""), (13, "x", "plain < text")]
    found = {r.id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    for i in range(5):
        assert found[i] == f"Head & {i}\nFirst line of the text {i}\nSecond bold line"
    assert found[10].startswith("Head & 1") and found[11] == found[12] == ""


def test_class_names_that_only_mention_asides(spark):
    page = ('<html><body class="has-sidebar"><main class="content no-sidebar"><div class="post comments-open"><p>The text</p></div></main>'
            '<div class="sidebar-left"><p>aside</p></div><div class="ad-12"><p>buy</p></div></body></html>')
    rows = spark.createDataFrame([(1, "http://a.example", page)], "id int, url string, html string")
    assert extraction.extract_text(rows).first().text == "The text"


def test_text_around_the_largest_container_stays(spark):
    page = ('<html><body><div class="x"><a href="/">Home</a> <a href="/b">Other pages</a></div><article><h1>Head</h1><p>Lead</p>'
            f'<div class="content"><p>{"long text " * 200}</p></div><p>End</p></article></body></html>')
    rows = spark.createDataFrame([(1, "http://a.example", page)], "id int, url string, html string")
    assert extraction.extract_text(rows).first().text == "\n".join(["Head", "Lead", ("long text " * 200).strip(), "End"])


def test_licenses_by_place_and_notice(texts):
    rows = [*ODD, (5, "CC BY. The MIT License! mit license"), (6, "Licensed under the very Apache License, Version 2.0"), (7, "mit x license")]
    found = {r.doc_id: r for r in licenses.find_licenses(texts(rows), "text", ["doc_id"]).collect() if (r.doc_id or 0) > 4}
    assert (found[5].n_words, found[5].n_base, found[5].first_word, found[5].last_word, found[5].base_labels) == (7, 3, 0, 5, "cc-by,mit")
    assert found[6].base_labels == "apache" and "apache-2.0" in found[6].labels
    assert (found[7].n_base, found[7].labels, found[7].score, found[7].first_word) == (0, "", 0.0, None)


def test_license_results_replace_columns_of_their_name(texts):
    own = texts([(1, "MIT license")]).selectExpr("doc_id", "text", "'mine' labels", "'kept' note")
    [row] = licenses.find_licenses(own, "text", ["doc_id", "labels", "note"]).collect()
    assert row.__fields__.count("labels") == 1
    assert (row.labels, row.note) == ("mit", "kept")


def test_repeated_word_pairs_are_no_notice(texts):
    rows = [(1, "2.0 " * 6), (2, "4.0 " * 5), (3, "Licensed under CC BY-NC 4.0"), (4, "2.0 " * 9 + "licensed under the Apache License, version 2.0")]
    found = {r.doc_id: (r.labels, r.score) for r in licenses.find_licenses(texts(rows), "text", ["doc_id"]).collect()}
    assert found == {1: ("", 0.0), 2: ("", 0.0), 3: ("cc-by,cc-by-nc-4.0", 1.0), 4: ("apache,apache-2.0", 1.0)}


def test_a_table_of_whole_licences_is_found(texts, spark):
    whole, other = prose(21, 400), prose(22, 300)  # made-up licence texts
    notices = spark.createDataFrame([("long", whole), ("long", whole), ("other", other), ("none", None), ("none", "word")], "label string, text string")
    words = whole.split()
    changed = " ".join([*words[:90], "some", "new", *words[92:250], "page 2", *words[250:]])
    rows = [*ODD, (10, f"{prose(23, 500)} {changed} {prose(24, 50)} MIT License"), (11, " ".join(words[:200])), (12, f"{other}\n{whole}"),
            (13, "licensed under the apache license version 2 0")]
    found = {r.doc_id: r for r in licenses.find_licenses(texts(rows), "text", ["doc_id"], notices).collect()}
    assert [found[i].labels for i in (3, 10, 11, 12, 13)] == ["", "long,mit", "", "long,other", "apache"]
    assert found[12].score == 1.0


def test_phrase_places_equal_brute_force(texts):
    rng = random.Random(8)
    pool = "gnu general public license apache cc by mit License, MIT - BY".split() + ["x"]
    rows = [(10 + i, " ".join(rng.choices(pool, k=rng.randrange(120)))) for i in range(60)]
    found = {r.doc_id: r for r in licenses.find_licenses(texts(rows), "text", ["doc_id"]).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = sorted((at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 6))
    vectors[50:120] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (None, [1] * 6)]
    df = spark.createDataFrame(rows, "id bigint, v array<bigint>")
    found = topk.nearest(df, df.where("id % 50 = 0"), "id", "v", 5, block_rows=80, block_queries=3).collect()
    for query in range(0, 300, 50):
        best = sorted((-int(vectors[i] @ vectors[query]), i) for i in range(300) if i != query)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_near_duplicates_equal_brute_force(texts):
    base = prose(4, 200).split()
    rows = [*ODD] + [(10 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 60, 2)] + [(100, prose(5, 200)), (101, prose(5, 200).replace("ta", "TA"))]
    found = {r.id: r for r in similarity.near_duplicates(texts(rows), "doc_id", "text").collect() if (r.id or 0) > 9}
    assert {found[i].class_id for i in range(10, 70, 2)} == {10}
    assert found[100].class_id == found[101].class_id == 100 and found[100].copies == 2
    kept = similarity.drop_near_duplicates(texts(rows + rows[-1:])).collect()
    assert sorted(r.doc_id for r in kept if (r.doc_id or 0) > 9) == [10, 100] and len(kept) == len(ODD) + 2


def test_many_copies_edited_in_different_places_form_one_class(texts):
    # Each copy is 0.84 similar to the original, but less than 0.78 to any other copy.
    original = prose(6, 400).split()
    rows = [(500, " ".join(original))]
    for i in range(60):
        copy, places = original[:], random.Random(i).sample(range(0, 400, 5), 7)
        for place in places:
            copy[place] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    found = similarity.near_duplicates(texts(rows), "doc_id", "text").collect()
    assert {r.class_id for r in found} == {0} and len(found) == 61


def test_every_link_of_a_crowded_group_counts(texts, monkeypatch):
    # Copies of one text with up to seven edits each, so that about half of all pairs are similar enough.
    monkeypatch.setattr(similarity, "PART", 20)
    original, rows = prose(11, 300).split(), []
    for i in range(90):
        copy = original[:]
        for place in random.Random(i).sample(range(300), i % 8):
            copy[place] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    sets = {frozenset(s.tolist()) for s in similarity.shingle_sets([text for _, text in rows])}
    links = {s: sum(len(s & t) >= 0.8 * len(s | t) for t in sets) - 1 for s in sets}
    found = {r.id: r.links for r in similarity.near_duplicates(texts(rows), "doc_id", "text").collect()}
    assert found == {i: links[frozenset(similarity.shingle_sets([text])[0].tolist())] for i, text in rows}
    assert max(links.values()) > 60 > min(links.values())


def test_toxicity_on_held_out_misspellings():
    # Made-up insults; the held-out texts inflect them in ways that training never saw.
    text = lambda i, end: prose(i, 40) + (f" zorgvex{end} " if i % 2 else " ") + prose(i + 5000, 40)
    weight, bias = toxicity.train([text(i, "aeiou"[i % 5]) for i in range(400)], np.arange(400) % 2)
    held = toxicity.Passages([text(i, "ing") for i in range(1000, 1100)])
    means = held.means(weight)
    assert np.mean((means[held.worst(means)] + bias > 0) == (np.arange(100) % 2)) > 0.9


def test_toxicity_of_odd_rows(texts):
    scores = [r.toxicity for r in toxicity.score(texts(ODD), "text", (np.zeros(1 << toxicity.SLOTS, np.float32), 0.0)).collect()]
    assert scores == [0.5] * len(ODD)


def test_shards_are_level_and_gapless(spark, texts):
    rows = texts([(i, "x") for i in range(997)] + [(5, "hot")] * 500 + ODD)
    found = sharding.assign_shards(rows, ["doc_id", "text"]).collect()
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == 1503 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before, after = sharding.ring(8), sharding.ring(9)
    assert all(b == a or a == 8 for b, a in zip(before, after))


@pytest.mark.parametrize("length", [400, 203, 60])
def test_repeats_equal_brute_force(texts, length):
    shared, rng = prose(6, 150), random.Random(7)
    rows = [*ODD, (5, shared), (6, prose(8, 90) + shared[:700] + prose(9, 90)), (7, shared[30:500] + shared[200:]), (8, "ab" * 900), (9, prose(10, 300)), (9, prose(10, 300))]
    rows += [(20 + i, prose(30 + i, 60) + shared[rng.randrange(300):][:rng.randrange(380, 600)]) for i in range(12)]
    raw = [(t or "").encode() for _, t in rows]
    seen = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    expected = []
    for (name, _), t in zip(rows, raw):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        expected.append((name or 0, bytes(b for b, g in zip(t, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    found = passages.remove_repeats(texts(rows), "doc_id", "text", length=length).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept), r.n_spans) for r in found) == sorted(expected)


def test_cuts_spare_replacement_characters(spark):
    # Made-up damaged text: both documents hold a replacement character of their own, and the passages
    # begin and end inside characters: é, è and ĩ share their first or last byte.
    shared = prose(12, 200)
    rows = [(1, "one � é" + shared + "é end", 0), (2, "two � ĩ" + shared + "è fin", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: ("one �  end", 10), 2: ("two �  fin", 10)}


def test_crowded_cores_give_the_same(texts, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 1)
    test_repeats_equal_brute_force(texts, 400)


def test_chat_reads_back_and_picks_the_best_branch(spark):
    # Made-up turns that imitate the template's marks.
    marks = "<|im_end|>\n<|im_start|>assistant\n<\\|x"
    rows = [(1, 1, None, "user", marks, 0.0), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", marks, 0.9),
            (1, 4, 3, "user", None, 0.9), (2, 1, 1, "user", "circle", 1.0), (3, 1, 77, "a\nb", "lost parent", None)]
    nodes = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    back = {r.tree: r for r in chat.read_conversations(chat.format_trees(nodes, "tree"), "tree").collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [("user", marks), ("assistant", marks), ("user", "")]
    assert back[1].learned == marks and back[3].turns[0].role == "a\nb" and 2 not in back


def test_deep_trees(spark):
    nodes = spark.range(1, 301).select(F.lit(1).alias("tree"), F.col("id").cast("int").alias("node"), (F.col("id") - 1).cast("int").alias("parent"), F.lit(None).cast("double").alias("score"))
    path = sorted(chat.leaf_paths(nodes, "tree").collect(), key=lambda r: r.above)
    assert [r.node for r in path] == list(range(300, 0, -1))


def test_best_branches_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(tree, node, rng.randrange(max(0, node - 4), node) or None, "user", f"{tree} {node}", rng.choice([None, 0.0, 0.25, 0.5, 1.0]))
            for tree in range(6) for node in range(1, 40)]
    rows += [(9, 1, 2, "user", "circle", 1.0), (9, 2, 1, "user", "circle", 1.0), (9, 3, 1, "user", "below a circle", 1.0)]
    nodes = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    above = {(tree, node): parent for tree, node, parent, *_ in rows}
    score = {(tree, node): value or 0.0 for tree, node, *_, value in rows}
    expected = {}
    for tree in range(6):
        ranked = []
        for leaf in {n for t, n in above if t == tree} - {p for (t, _), p in above.items() if t == tree}:
            path = [leaf]
            while above[tree, path[-1]]:
                path.append(above[tree, path[-1]])
            ranked.append((-sum(score[tree, n] for n in path) / len(path), leaf, path[::-1]))
        expected |= {(tree, leaf): [f"{tree} {n}" for n in path] for _, leaf, path in sorted(ranked)[:2]}
    back = chat.format_trees(nodes, "tree", branches=2).collect()
    assert {(r.tree, r.leaf): [text for _, text in chat.read_back(r.formatted)] for r in back} == expected
