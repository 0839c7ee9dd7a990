"""Declared schemas and readers for the five landed football feeds.

Each landed table holds one row per fetched document: the provider's nested
payload plus three landing columns (``fetch_id``, ``fetched_at``,
``received_at``). Readers always pass the declared schema, so no inference
pass runs, types never drift between loads, and nested-field pruning lets a
job read only the struct leaves it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, LongType, StringType, StructField,
                               StructType, TimestampType)
from starloom.sources.tables import TableStore

FEEDS = ("standings", "teams", "club_info", "player_details", "scorers")

# The array holding each feed's payload records.
MAIN_ARRAY = {
    "standings": "standings",
    "teams": "teams",
    "club_info": "teams",
    "player_details": "teams",
    "scorers": "scorers",
}


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

LANDING = [("fetch_id", L), ("fetched_at", TimestampType()), ("received_at", TimestampType())]
FILTERS = _struct(("season", S))
COMPETITION = _struct(("id", L), ("name", S), ("code", S), ("type", S))
SEASON = _struct(("id", L), ("startDate", S), ("endDate", S), ("currentMatchday", L), ("winner", S))

STANDING_TEAM = _struct(("id", L), ("name", S), ("shortName", S), ("tla", S), ("crest", S))
TABLE_ENTRY = _struct(
    ("position", L), ("team", STANDING_TEAM), ("playedGames", L), ("won", L), ("draw", L),
    ("lost", L), ("points", L), ("goalsFor", L), ("goalsAgainst", L), ("goalDifference", L),
)
STANDING = _struct(("stage", S), ("type", S), ("group", S), ("table", ArrayType(TABLE_ENTRY)))

COACH = _struct(
    ("id", L), ("name", S), ("dateOfBirth", S), ("nationality", S),
    ("contract", _struct(("start", S), ("until", S))),
)
TEAM = _struct(
    ("id", L), ("name", S), ("shortName", S), ("tla", S), ("crest", S), ("founded", L),
    ("venue", S), ("address", S), ("website", S), ("coach", COACH),
    ("squad", ArrayType(_struct(("name", S)))),
)
CLUB = _struct(
    ("id", L), ("name", S), ("shortName", S), ("tla", S), ("crest", S), ("address", S),
    ("website", S), ("founded", L), ("clubColors", S), ("venue", S),
    ("runningCompetitions", ArrayType(_struct(("id", L), ("name", S), ("code", S)))),
)
SQUAD_MEMBER = _struct(("id", L), ("name", S), ("position", S), ("dateOfBirth", S), ("nationality", S))
PLAYER_TEAM = _struct(("id", L), ("name", S), ("squad", ArrayType(SQUAD_MEMBER)))
SCORER = _struct(
    ("player", _struct(("id", L), ("name", S), ("section", S))),
    ("team", _struct(("id", L), ("name", S))),
    ("playedMatches", L), ("goals", L), ("assists", L), ("penalties", L),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "standings": _struct(*LANDING, ("filters", FILTERS), ("competition", COMPETITION),
                         ("season", SEASON), ("standings", ArrayType(STANDING))),
    "teams": _struct(*LANDING, ("filters", FILTERS), ("competition", COMPETITION),
                     ("season", SEASON), ("teams", ArrayType(TEAM))),
    "club_info": _struct(*LANDING, ("competition", COMPETITION), ("teams", ArrayType(CLUB))),
    "player_details": _struct(*LANDING, ("competition", COMPETITION),
                              ("teams", ArrayType(PLAYER_TEAM))),
    "scorers": _struct(*LANDING, ("filters", FILTERS), ("competition", COMPETITION),
                       ("season", SEASON), ("scorers", ArrayType(SCORER))),
}


def feed_path(feeds_dir: str, feed: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{feed}.parquet"


def only_fields(kind: DataType, paths: tuple[str, ...]) -> DataType:
    """A nested type cut down to the fields on dotted ``paths``; a path keeps all that lies below it."""
    if isinstance(kind, ArrayType):
        return ArrayType(only_fields(kind.elementType, paths))
    if not isinstance(kind, StructType) or "" in paths:
        return kind
    below = {f.name: tuple(p.partition(".")[2] for p in paths if p.partition(".")[0] == f.name) for f in kind.fields}
    return StructType([StructField(f.name, only_fields(f.dataType, below[f.name]), True)
                       for f in kind.fields if below[f.name]])


def read_feed(spark: SparkSession, feeds_dir: str, feed: str, only: tuple[str, ...] = ()) -> DataFrame:
    """Read one landed feed with its declared nested schema, from a Parquet table or a store that deliveries fill.

    ``only`` names the payload fields that a job needs. Spark cannot find
    them by itself once a list is exploded into a struct that is shuffled.
    """
    schema = only_fields(FEED_SCHEMAS[feed], (*[name for name, _ in LANDING], *only)) if only else FEED_SCHEMAS[feed]
    return spark.read.schema(schema).parquet(*(TableStore(spark, feeds_dir).paths(feed) or [feed_path(feeds_dir, feed)]))


def read_json_feed(spark: SparkSession, path: str, feed: str, multiline: bool = False) -> DataFrame:
    """Read raw JSON documents of one feed with its declared schema.

    One JSON document per line by default; ``multiline`` reads
    pretty-printed files, one document per file. Fields missing from the
    documents come back NULL; a ``winner`` object is kept as its JSON text.
    """
    return (spark.read.schema(FEED_SCHEMAS[feed])
            .option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE")
            .json(path))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Each fetched document once.

    Copies of a fetch_id are identical rows, so any copy can stand for the
    document. The aggregation keeps one row per fetch_id with a map-side
    partial step, so a document delivered many times is reduced before the
    shuffle.
    """
    return docs.dropDuplicates(["fetch_id"])


#: So many documents list about 200,000 people, who can be sorted in little memory.
DOCUMENTS_A_PART = 500
#: Up to so many partitions, Spark shuffles rows without sorting, and maybe spilling, them first.
UNSORTED_PARTS = 200
#: From there on partitions grow up to so many documents, whose people can still be sorted in memory.
MOST_DOCUMENTS_A_PART = 3500


def parts_for(docs: DataFrame) -> int:
    """How many partitions the listings of these documents need so that no task spills while sorting them.

    Sizes of shuffled data don't tell this: listings compress to a small part of what they take in memory.
    """
    count = docs.count()
    return max(docs.sparkSession.sparkContext.defaultParallelism, min(UNSORTED_PARTS, -(-count // DOCUMENTS_A_PART)),
               -(-count // MOST_DOCUMENTS_A_PART))


def before(docs: DataFrame, instant) -> DataFrame:
    """Documents fetched strictly before ``instant`` (pushed down to the scan)."""
    return docs.where(F.col("fetched_at") < F.lit(instant))
