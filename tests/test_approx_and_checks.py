"""Approximate queries within their tolerances, and checks on hand-built violations."""

import math
import os
from datetime import datetime

from pyspark.sql import functions as F

from starloom.functions import normalize, seconds_between
from starloom.plans import history, landing, quality
from starloom.plans.analytics import squad_listings
from starloom.plans.warehouse import integrity_problems
from starloom.sources.feeds import read_feed


def test_approx_distinct_players_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.competition_id: r.n for r in
             squad_listings(read_feed(spark, folder, "player_details"))
             .where(F.col("competition_id").isNotNull() & F.col("p.id").isNotNull())
             .groupBy("competition_id").agg(F.countDistinct("p.id").alias("n")).collect()}
    approx = {r.competition_id: r.approx_players for r in quality.approx_distinct_players(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for cid, n in exact.items():
        assert abs(approx[cid] - n) <= 0.05 * n


def test_delay_quantiles_within_one_percent_in_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    delays = {}
    for r in (landing.documents(spark, folder)
              .select("feed", seconds_between("received_at", "fetched_at").alias("d")).collect()):
        delays.setdefault(r.feed, []).append(r.d)
    for r in landing.approx_arrival_delay_quantiles(spark, folder).collect():
        values = sorted(delays[r.feed])
        n = len(values)
        assert r.documents == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_frequent_nationalities_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = (squad_listings(read_feed(spark, folder, "player_details")).where(F.col("p").isNotNull())
            .select(normalize(F.col("p.nationality")).alias("nat")).collect())
    total = len(rows)
    counts = {}
    for r in rows:
        counts[r.nat] = counts.get(r.nat, 0) + 1
    got = {r.nationality: r.approx_listings for r in quality.approx_frequent_nationalities(spark, folder).collect()}
    for nat, c in counts.items():
        if nat is None:
            continue
        if c >= 0.025 * total:
            assert nat in got
        if c < 0.015 * total:
            assert nat not in got
    for nat, c in got.items():
        assert abs(c - counts[nat]) <= 0.005 * total


def test_transfer_components_on_the_sample(spark, sample_dir):
    edges = [(r.from_club, r.to_club) for r in history.player_transfers(spark, sample_dir).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.club_id: (r.component_id, r.component_size)
           for r in history.club_transfer_components(spark, sample_dir).collect()}
    assert got == expected


def test_integrity_check_finds_each_problem(spark):
    t = datetime
    rows = [
        (1, t(2025, 1, 1), None, True),          # clean key
        (2, t(2025, 1, 1), None, True), (2, t(2025, 2, 1), None, True),   # several current, overlap
        (3, t(2025, 1, 1), t(2025, 2, 1), False),                          # no current
        (4, t(2025, 3, 1), t(2025, 2, 1), False), (4, t(2025, 4, 1), None, True),  # inverted
        (5, t(2025, 1, 1), t(2025, 2, 1), True),                           # bad flag
        (6, t(2025, 1, 1), t(2025, 3, 1), False), (6, t(2025, 2, 1), None, True),  # overlap
    ]
    dim = spark.createDataFrame(rows, "player_id int, valid_from timestamp, valid_to timestamp, is_current boolean")
    got = {(r.player_id, r.problem) for r in integrity_problems(dim).collect()}
    assert got == {(2, "several_current"), (2, "overlap"), (3, "no_current"), (4, "inverted"),
                   (5, "bad_flag"), (6, "overlap")}
