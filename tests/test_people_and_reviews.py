"""Published competition documents, found person ids and the repaired player history, against plain Python."""

import glob
import json

from pyspark.sql import functions as F

from starloom.functions import record_hash
from starloom.plans import people, repair, reviews
from starloom.plans.common import scratch_store
from starloom.plans.gold import Warehouse
from starloom.plans.silver import PLAYER_HASH_INPUTS
from starloom.plans.warehouse import replay_players
from starloom.session import new_run_folder
from starloom.sources.feeds import read_feed


def blank_free(text):
    return text if text is None else text.strip(" \t")


def get(value, *path):
    for name in path:
        value = None if value is None else value[name]
    return value


def expected_documents(spark, folder):
    latest = {}
    for feed in ("standings", "teams", "scorers"):
        for doc in read_feed(spark, folder, feed).collect():
            competition, seen = get(doc, "competition", "id"), (doc.fetched_at, doc.fetch_id)
            if competition is not None and seen > latest.setdefault(competition, {}).get(feed, (doc.fetched_at.min,))[:2]:
                latest[competition][feed] = (*seen, doc)
    found = {}
    for competition, docs in latest.items():
        of = lambda feed, items: (docs[feed][2][items] if feed in docs else None) or []
        newest = max(docs.values(), key=lambda d: d[:2])
        found[competition] = newest[0], {
            "competition_id": competition, "name": blank_free(newest[2].competition.name),
            "table": [{"group": s.group, "position": get(e, "position"), "club_id": get(e, "team", "id"), "played_games": get(e, "playedGames"),
                       "points": get(e, "points")} for s in of("standings", "standings") if get(s, "type") == "TOTAL" for e in s.table or []],
            "clubs": [{"club_id": get(t, "id"), "name": blank_free(get(t, "name")), "coach": blank_free(get(t, "coach", "name")),
                       "players": [blank_free(get(p, "name")) for p in get(t, "squad") or []]} for t in of("teams", "teams")],
            "scorers": [{"player_id": get(s, "player", "id"), "name": blank_free(get(s, "player", "name")), "club_id": get(s, "team", "id"),
                         "goals": get(s, "goals")} for s in of("scorers", "scorers")]}
    return found


def test_competition_documents(spark, odd_dir):
    folder = new_run_folder(spark, "competitions")
    found = reviews.publish_competitions(spark, odd_dir, folder).collect()
    expected = expected_documents(spark, odd_dir)
    texts = {c: json.dumps(d, ensure_ascii=False, separators=(",", ":")) for c, (_, d) in expected.items()}
    assert texts and {r.competition_id: r.document for r in found} == texts
    assert {r.competition_id: r.updated_at for r in found} == {c: at for c, (at, _) in expected.items()}
    files = glob.glob(f"{folder.removeprefix('file:')}/documents/competition=*/*.json")
    assert sorted(open(f, encoding="utf-8").read().rstrip("\n") for f in files) == sorted(texts.values())


def test_a_competition_of_one_feed_has_empty_lists(spark):
    folder = new_run_folder(spark, "one-feed")
    # Made-up documents: a null entry, a quote and a tab inside a name, and no other feed with this competition.
    rows = {"scorers": "1L fetch_id, named_struct('id', 5L, 'name', ' \tCup \"A\"\tB\t ') competition, array(null, named_struct('goals', 2L)) scorers",
            "teams": "2L fetch_id, named_struct('id', cast(null as bigint)) competition", "standings": "3L fetch_id"}
    for feed, columns in rows.items():
        spark.sql(f"select timestamp'2025-01-01' fetched_at, {columns}").write.parquet(f"{folder}/{feed}.parquet")
    [row] = reviews.competition_documents(spark, folder).collect()
    empty = '{"player_id":null,"name":null,"club_id":null,"goals":%s}'
    assert row.document == ('{"competition_id":5,"name":"Cup \\"A\\"\\tB","table":[],"clubs":[],"scorers":['
                            + empty % "null" + "," + empty % 2 + "]}")


def test_found_ids_are_filled_in(spark, odd_dir):
    store = scratch_store(spark, "people")
    report = people.load_with_found_ids(store, odd_dir).collect()
    found = {(r.feed, r.fetch_id, r.club_id, r.person_name): r.person_id for r in report}
    assert any(found.values()) and len(found) == len(report)
    for table, (_, key, name) in people.LISTINGS.items():
        feed, build, _ = people.bronze.BRONZE_TABLES[table]
        before, after = build(read_feed(spark, odd_dir, feed)), store.read(table)
        assert before.schema == after.schema
        expected = []
        for row in map(lambda r: r.asDict(), before.collect()):
            if row[key] is None:
                clean = None if row[name] is None else blank_free(row[name]).lower()
                row[key] = found.get((feed, row["fetch_id"], row["club_id"], clean))
            expected.append(str(row))
        assert sorted(expected) == sorted(str(r.asDict()) for r in after.collect())


def test_players_and_coaches_are_matched_apart(spark):
    # Made-up people: Ann is known by two ids as a player, Bo by one as a coach.
    columns = "player_id long, player_name string, club_id long"
    players = spark.createDataFrame([(1, "Ann", 7), (None, "Bo ", 7), (None, None, 7)], columns)
    scorers = spark.createDataFrame([(2, "\tANN", 7), (3, "Cy", None)], columns)
    coaches = spark.createDataFrame([(9, "bo", 7)], "manager_id long, manager_name string, club_id long")
    known = people.known_people({"players_details": players, "top_scorers": scorers, "managers_info": coaches}).collect()
    assert {(r.whom, r.person_name, r.candidates, r.person_id) for r in known} == {("player", "ann", 2, None), ("manager", "bo", 1, 9)}


def test_false_versions_are_merged(spark, odd_dir):
    store = scratch_store(spark, "repair")
    before = replay_players(spark, odd_dir, store).collect()
    scorers = {r.player_id for r in Warehouse(spark, odd_dir, store).fact_scorers().collect()}
    repaired = repair.repair_players(store)
    rows = [tuple(r) for r in repaired.orderBy("player_sk").collect()]

    expected, stands_for, last = {}, {}, {}
    for old in sorted(before, key=lambda r: (r.valid_from, r.player_sk)):
        row = old.asDict()
        if old.player_id is not None:
            row |= {c: blank_free(row[c]) for c in repair.TRIMMED}
            state = tuple(row[c] for c in repair.STATE)
            kept, known = last.get(old.player_id, (None, None))
            if known == state:
                expected[kept] |= {c: row[c] for c in ("valid_to", "is_current", "ingestion_ts")}
                stands_for[kept] += 1
                continue
            last[old.player_id] = old.player_sk, state
        expected[old.player_sk], stands_for[old.player_sk] = row, 1
    ignored = repaired.columns.index("record_hash")
    without_hash = lambda values: values[:ignored] + values[ignored + 1:]
    assert max(stands_for.values()) > 1
    assert [without_hash(r) for r in rows] == [without_hash((*expected[sk].values(), stands_for[sk])) for sk in sorted(expected)]
    keyed = store.read("dim_players").where("player_id is not null")
    assert keyed.where(F.col("record_hash") != record_hash(*PLAYER_HASH_INPUTS)).count() == 0

    fact = store.read("gold_fact_top_scorers").select("player_id", "player_sk").collect()
    assert sorted(map(tuple, fact)) == sorted((r["player_id"], sk) for sk, r in expected.items() if r["player_id"] in scorers)
    assert store.fingerprint("gold/dim_players") == store.fingerprint("dim_players")
    state = [store.fingerprint(t) for t in ("dim_players", "gold_fact_top_scorers")]
    assert repair.repair_players(store).where("merged > 1").count() == 0
    assert state == [store.fingerprint(t) for t in ("dim_players", "gold_fact_top_scorers")]
