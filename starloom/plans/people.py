"""Finding the ids of players and coaches that some documents list without one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import trim_blanks
from starloom.plans import bronze
from starloom.plans.common import scratch_store
from starloom.sources.feeds import read_feed
from starloom.sources.tables import TableStore

#: Bronze tables that list people: whom, and the columns of id and name.
LISTINGS = {"players_details": ("player", "player_id", "player_name"), "top_scorers": ("player", "player_id", "player_name"),
            "managers_info": ("manager", "manager_id", "manager_name")}


def clean_name(name: Column | str) -> Column:
    """A name as people are compared by: without outer spaces and tabs, in lower case."""
    return F.lower(trim_blanks(name))


def known_people(tables: dict[str, DataFrame]) -> DataFrame:
    """The number of different ids listed under each club and clean name, and the id where there is one.

    Players of squads and scorers' lists count together, coaches on their own.
    """
    listed = reduce(DataFrame.unionByName, [
        tables[table].where(F.col(key).isNotNull())
        .select(F.lit(whom).alias("whom"), "club_id", clean_name(name).alias("person_name"), F.col(key).alias("id"))
        for table, (whom, key, name) in LISTINGS.items()])
    return (listed.where("club_id is not null and person_name <> ''").groupBy("whom", "club_id", "person_name")
            .agg(F.count_distinct("id").alias("candidates"), F.max("id").alias("person_id"))
            .withColumn("person_id", F.when(F.col("candidates") == 1, F.col("person_id"))))


def fill_ids(rows: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """Rows of a bronze table with the ids that are found; only rows without one are moved."""
    whom, key, name = LISTINGS[table]
    people = known.where((F.col("whom") == whom) & F.col("person_id").isNotNull()).select(F.col("club_id").alias("_club"), "person_name", "person_id")
    missing = rows.where(F.col(key).isNull())
    found = missing.join(people, (missing["club_id"] == people["_club"]) & (clean_name(missing[name]) == people["person_name"]), "left")
    return rows.where(F.col(key).isNotNull()).unionByName(found.withColumn(key, F.col("person_id")).select(*rows.columns))


def missing_listings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Listings without an id per document, club and clean name; repeated documents count once."""
    squads = (read_feed(spark, feeds_dir, "player_details", ("teams.id", "teams.squad.id", "teams.squad.name"))
              .select("fetch_id", F.posexplode("teams").alias("at", "t")).select("fetch_id", "at", "t.id", F.posexplode("t.squad").alias("place", "p"))
              .where("p is not null").select(F.lit("player_details").alias("feed"), F.lit("player").alias("whom"), "fetch_id", "at", "place",
                                             F.col("id").alias("club_id"), F.col("p.id").alias("person"), F.col("p.name").alias("name")))
    scorers = (read_feed(spark, feeds_dir, "scorers", ("scorers.team.id", "scorers.player.id", "scorers.player.name"))
               .select("fetch_id", F.posexplode("scorers").alias("at", "s")).where("s is not null")
               .select(F.lit("scorers").alias("feed"), F.lit("player").alias("whom"), "fetch_id", "at", F.lit(0).alias("place"),
                       F.col("s.team.id").alias("club_id"), F.col("s.player.id").alias("person"), F.col("s.player.name").alias("name")))
    coaches = (read_feed(spark, feeds_dir, "teams", ("teams.id", "teams.coach.id", "teams.coach.name"))
               .select("fetch_id", F.posexplode("teams").alias("at", "t")).where("t.coach is not null")
               .select(F.lit("teams").alias("feed"), F.lit("manager").alias("whom"), "fetch_id", "at", F.lit(0).alias("place"),
                       F.col("t.id").alias("club_id"), F.col("t.coach.id").alias("person"), F.col("t.coach.name").alias("name")))
    return (squads.union(scorers).union(coaches).where("person is null").dropDuplicates(["feed", "fetch_id", "at", "place"])
            .groupBy("feed", "whom", "fetch_id", "club_id", clean_name("name").alias("person_name")).agg(F.count("*").alias("listings")))


def load_with_found_ids(store: TableStore, feeds_dir: str) -> DataFrame:
    """Write the bronze tables of players, scorers and coaches with the ids that other listings give away.

    An id is filled in where exactly one is known for the club and clean
    name. Returns what was found for each listing without one.
    """
    spark = store.spark
    tables = {}
    for table in LISTINGS:
        feed, build, _ = bronze.BRONZE_TABLES[table]
        tables[table] = build(read_feed(spark, feeds_dir, feed))
    known = store.overwrite("known_people", known_people(tables))
    with store.transaction():
        for table, rows in tables.items():
            store.overwrite(table, fill_ids(rows, table, known))
    return (missing_listings(spark, feeds_dir).join(known, ["whom", "club_id", "person_name"], "left")
            .select("feed", "fetch_id", "club_id", "person_name", "listings", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "person_id"))


def missing_person_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Listings of players and coaches without an id, and the id that other listings give them."""
    return load_with_found_ids(scratch_store(spark, "people"), feeds_dir)
