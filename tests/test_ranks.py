"""Counts by place against comparing every two rows."""

import random

from pyspark.sql import functions as F

from starloom.operators.ranks import count_before, count_enclosing


def test_counts_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        start = rng.randrange(-40, 60)
        rows.append((rng.choice("aab"), i, start, start + rng.randrange(50)))
    df = spark.createDataFrame(rows, "k string, id int, start bigint, stop bigint")
    for ties in (False, True):
        found = {r.id: r.n for r in count_before(df, ["k"], F.col("start"), "n", F.col("id") % 3 == 0, ties, span=7).collect()}
        assert found == {i: sum(k == l and j % 3 == 0 and (t < s or ties and t == s) for l, j, t, _ in rows) for k, i, s, _ in rows}
    found = {r.id: r.enclosing for r in count_enclosing(df, ["k"], "id", "start", "stop", span=7).collect()}
    assert found == {i: sum(k == l and t <= s and v >= u for l, _, t, v in rows) for k, i, s, u in rows}
    assert count_enclosing(df.limit(0), ["k"], "id", "start", "stop").count() == 0
