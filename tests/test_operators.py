"""Operators checked against brute-force Python on small generated rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starloom.operators.graph import connected_components
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.runs import collapse_runs, previous_values, runs_in_order


def observations(seed: int, keys: int = 5, per_key: int = 40):
    rng = random.Random(seed)
    base = datetime(2024, 8, 1)
    rows = []
    fid = 0
    for k in range(keys):
        for _ in range(per_key):
            fid += 1
            ts = base + timedelta(hours=rng.randrange(0, 24 * 20))
            state = rng.choice(["a", "b", None]) if k % 2 else rng.choice(["a", "a", "b"])
            rows.append((k, ts, fid, state, f"c{fid}"))
    # A repeated timestamp so the tie-breaker matters.
    rows.append((0, base, 10_000, "z", "tie"))
    rows.append((0, base, 10_001, "z", "tie2"))
    return rows


def brute_runs(rows):
    out = {}
    for k in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        runs = []
        for r in seq:
            if runs and runs[-1]["state"] == r[3]:
                runs[-1]["n"] += 1
                runs[-1]["last"] = r[1]
            else:
                runs.append({"state": r[3], "first": r[1], "last": r[1], "n": 1, "carry": r[4]})
        out[k] = runs
    return out


def test_collapse_runs_matches_single_pass(spark):
    rows = observations(7)
    df = spark.createDataFrame(rows, "k int, ts timestamp, fid bigint, state string, c string")
    for bucket in (3600, 86400, 10 * 86400):
        got = collapse_runs(df, ["k"], "ts", "fid", "state", carry=["c"], bucket_seconds=bucket).collect()
        expected = brute_runs(rows)
        by_key = {}
        for r in sorted(got, key=lambda r: (r.k, r.run_no)):
            by_key.setdefault(r.k, []).append({"state": r.state, "first": r.first_ts, "last": r.last_ts,
                                               "n": r.observations, "carry": r.c})
        assert by_key == expected


def test_runs_in_order_equal_collapsed_runs(spark):
    df = spark.createDataFrame(observations(8), "k int, ts timestamp, fid bigint, state string, c string")
    columns = ["k", "run_no", "state", "c", "first_ts", "first_tb", "last_ts", "last_tb", "observations"]
    one, two = (sorted(map(str, f(df, ["k"], "ts", "fid", "state", carry=["c"]).select(columns).collect()))
                for f in (runs_in_order, collapse_runs))
    assert one == two


def test_previous_values_matches_lag(spark):
    rows = observations(11)
    df = spark.createDataFrame(rows, "k int, ts timestamp, fid bigint, state string, c string")
    got = {r.fid: (r.prev_c, r.has_prev) for r in
           previous_values(df, ["k"], "ts", "fid", ["c"], bucket_seconds=86400).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            assert got[r[2]] == ((seq[i - 1][4], True) if i else (None, False))


def test_connected_components_against_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)] + [(100, 101), (101, 102), (None, 5)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    vertices = {v for e in edges for v in e if v is not None and e[0] is not None and e[1] is not None}
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in comps.values() for v in members}
    assert got == expected


def test_connected_components_evaluate_edges_once(spark):
    plans = []

    def materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.localCheckpoint()

    edges = spark.range(5).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(edges, materialize=materialize).where("component = 0").count() == 6
    assert ["Range" in plan for plan in plans] == [True] + [False] * (len(plans) - 1)


def test_surrogate_keys_dense_and_unique(spark):
    df = spark.range(0, 1000).repartition(7).withColumn("x", F.col("id") * 2)
    keyed = assign_surrogate_keys(df, "sk", 42)
    keys = sorted(r.sk for r in keyed.collect())
    assert keys == list(range(42, 1042))
    assert keyed.columns == ["sk", "id", "x"]


def test_gap_sessions_match_sorted_scan(spark):
    from starloom.operators.runs import gap_sessions

    rows = observations(5)
    df = spark.createDataFrame(rows, "k int, ts timestamp, fid bigint, state string, c string")
    gap = 5 * 3600
    for bucket in (3600, 86400):
        got = {r.fid: r.session_start for r in
               gap_sessions(df, ["k"], "ts", "fid", gap, bucket_seconds=bucket).collect()}
        for k in {r[0] for r in rows}:
            seq = sorted([r for r in rows if r[0] == k], key=lambda r: (r[1], r[2]))
            start = None
            for i, r in enumerate(seq):
                if i == 0 or (r[1] - seq[i - 1][1]).total_seconds() > gap:
                    start = r[1]
                assert got[r[2]] == start


def test_as_of_join_matches_brute_force(spark):
    from starloom.operators.runs import as_of_join

    rng = random.Random(9)
    base = datetime(2024, 8, 1)
    right = {(k, base + timedelta(hours=rng.randrange(0, 24 * 15))): f"r{k}-{i}"
             for k in range(4) for i in range(12)}
    left = [(k, base + timedelta(hours=rng.randrange(0, 24 * 15)), i) for k in range(5) for i in range(30)]
    # One left row exactly at a right time: the right row counts (at or before).
    k0, t0 = next(iter(right))
    left.append((k0, t0, 999))
    rdf = spark.createDataFrame([(k, t, v) for (k, t), v in right.items()], "k int, ts timestamp, v string")
    ldf = spark.createDataFrame(left, "k int, ts timestamp, n int")
    for bucket in (3600, 86400):
        got = {(r.k, r.n): r.v for r in as_of_join(ldf, rdf, ["k"], "ts", ["v"], bucket).collect()}
        for k, t, n in left:
            earlier = [(rt, v) for (rk, rt), v in right.items() if rk == k and rt <= t]
            assert got[(k, n)] == (max(earlier)[1] if earlier else None)


def test_listings_are_dealt_into_small_parts(spark):
    from starloom.sources.feeds import parts_for

    assert [parts_for(spark.range(n)) for n in (1, 50_000, 100_001, 600_000, 1_400_000)] == [
        spark.sparkContext.defaultParallelism, 100, 200, 200, 400]


def test_all_rows_that_tie_for_the_first_place_stay(spark):
    from pyspark.sql import functions as F

    from starloom.operators.dedupe import all_first_per_key

    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (None, 1, "d"), (None, 1, "e")], "k int, t int, v string")
    assert sorted(r.v for r in all_first_per_key(rows, ["k"], [F.col("t").desc()]).collect()) == ["a", "b", "d", "e"]


def test_players_move_without_their_hashes(spark, sample_dir):
    from starloom.plans import bronze, silver
    from starloom.plans.common import SECOND_LOAD
    from starloom.sources.feeds import read_feed

    staged = silver.build_players(bronze.build_players(read_feed(spark, sample_dir, "player_details")), SECOND_LOAD)
    plan = staged._jdf.queryExecution().sparkPlan().toString()
    assert "sha2" in plan.split("rank(")[0] and "sha2" not in plan.split("rank(", 1)[1]
