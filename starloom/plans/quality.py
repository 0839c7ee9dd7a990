"""Data-quality and profiling queries over the raw feeds and bronze tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import reliable_checkpoint
from starloom.functions import clean_club_name, normalize, parse_loose_date
from starloom.plans import bronze
from starloom.plans.analytics import squad_fields, squad_listings
from starloom.sources.feeds import read_feed


def malformed_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw date texts the warehouse's date parsing turns into NULL, by field."""
    players = bronze.build_players(read_feed(spark, feeds_dir, "player_details"))
    managers = bronze.build_managers(read_feed(spark, feeds_dir, "teams"))
    fields = [players.select(F.lit("player_birth").alias("field"), F.col("date_of_birth").alias("raw_value"),
                             F.col("player_id").alias("person"))]
    for name, column in (("manager_birth", "date_of_birth"), ("contract_start", "contract_start_date"),
                         ("contract_end", "contract_end_date")):
        fields.append(managers.select(F.lit(name).alias("field"), F.col(column).alias("raw_value"),
                                      F.col("manager_id").alias("person")))
    values = reduce(DataFrame.unionByName, fields)
    bad = values.where(F.col("raw_value").isNotNull() & parse_loose_date("raw_value").isNull())
    return bad.groupBy("field", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("person").alias("people"))


def null_business_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows with a NULL business key in each bronze table."""
    keyed = [
        ("league_standing", "id", bronze.build_standings(read_feed(spark, feeds_dir, "standings"))),
        ("clubs_info", "id", bronze.build_clubs(read_feed(spark, feeds_dir, "club_info"))),
        ("players_details", "player_id", bronze.build_players(read_feed(spark, feeds_dir, "player_details"))),
        ("top_scorers", "player_id", bronze.build_scorers(read_feed(spark, feeds_dir, "scorers"))),
        ("managers_info", "manager_id", bronze.build_managers(read_feed(spark, feeds_dir, "teams"))),
        ("season_info", "season_id", bronze.build_season(read_feed(spark, feeds_dir, "teams"))),
    ]
    parts = [df.agg(F.count(F.when(F.col(key).isNull(), 1)).alias("null_rows"),
                    F.count(F.lit(1)).alias("total_rows"))
             .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                     F.col("null_rows").cast("bigint"), F.col("total_rows").cast("bigint"))
             for table, key, df in keyed]
    return reduce(DataFrame.unionByName, parts)


def repeated_squad_listings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Players listed more than once in one player_details document."""
    rows = (squad_listings(read_feed(spark, feeds_dir, "player_details", squad_fields()), distinct=True)
            .where(F.col("p.id").isNotNull()))
    return (rows.groupBy("fetch_id", F.col("p.id").alias("player_id"))
            .agg(F.first("competition_id").alias("competition_id"),
                 F.count(F.lit(1)).alias("listings"), F.count_distinct("club_id").alias("clubs"))
            .where(F.col("listings") >= 2)
            .select("fetch_id", "player_id", "competition_id", F.col("listings").cast("bigint"),
                    F.col("clubs").cast("bigint")))


def team_names(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every (team id, team name) pair delivered by the five feeds."""
    st = (read_feed(spark, feeds_dir, "standings").select(F.explode("standings.table").alias("t"))
          .select(F.explode("t").alias("e")).select(F.col("e.team.id").alias("club_id"),
                                                    F.col("e.team.name").alias("name")))
    sc = (read_feed(spark, feeds_dir, "scorers").select(F.explode("scorers").alias("s"))
          .select(F.col("s.team.id").alias("club_id"), F.col("s.team.name").alias("name")))
    listed = [read_feed(spark, feeds_dir, f).select(F.explode("teams").alias("t"))
              .select(F.col("t.id").alias("club_id"), F.col("t.name").alias("name"))
              for f in ("teams", "club_info", "player_details")]
    return reduce(DataFrame.unionByName, [st, sc, *listed])


def club_name_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Spellings of each club across the feeds before and after scorer-style cleaning."""
    names = (team_names(spark, feeds_dir)
             .where(F.col("club_id").isNotNull() & F.col("name").isNotNull())
             .distinct())
    return (names.groupBy("club_id").agg(
        F.count_distinct("name").alias("raw_variants"),
        F.array_sort(F.collect_set(clean_club_name("name"))).alias("clean_names"))
        .select("club_id", F.col("raw_variants").cast("bigint"),
                F.size("clean_names").cast("bigint").alias("clean_variants"), "clean_names"))


def squad_nationalities(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every squad listing's normalized nationality (NULL kept)."""
    rows = squad_listings(read_feed(spark, feeds_dir, "player_details")).where(F.col("p").isNotNull())
    return rows.select(normalize(F.col("p.nationality")).alias("nationality"))


def approx_frequent_nationalities(spark: SparkSession, feeds_dir: str,
                                  support: float = 0.02) -> DataFrame:
    """Nationalities carrying at least ``support`` of all squad listings, with counts.

    Counting per nationality is a grouped count with map-side partial sums,
    so the per-value counts are exact and only as many rows as there are
    nationalities cross the shuffle; the threshold is applied against the
    total number of listings (NULL nationalities count in the total).
    """
    rows = squad_nationalities(spark, feeds_dir)
    counts = rows.groupBy("nationality").agg(F.count(F.lit(1)).alias("n"))
    counts = reliable_checkpoint(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("nationality").isNotNull())
            .where(F.col("n") >= F.lit(support * total))
            .select("nationality", F.col("n").cast("bigint").alias("approx_listings")))


def approx_distinct_players(spark: SparkSession, feeds_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct squad players per competition (HyperLogLog++ sketches)."""
    rows = squad_listings(read_feed(spark, feeds_dir, "player_details"))
    return (rows.where(F.col("competition_id").isNotNull() & F.col("p.id").isNotNull())
            .groupBy("competition_id")
            .agg(F.approx_count_distinct(F.col("p.id"), rsd).cast("bigint").alias("approx_players")))

