"""Shared settings of the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.functions import utc
from starloom.session import new_run_folder
from starloom.sources.tables import TableStore

# Default load instants of the two-load scenario: mid-season and season end.
FIRST_LOAD = utc(2025, 1, 1)
SECOND_LOAD = utc(2025, 7, 1)

# Label stamped on silver rows: the domain of the feed provider.
PROVIDER_LABEL = "football-data.org"

# Labels stamped on versions opened by the Type 2 loads.
PLAYERS_LABEL = "silver_players"
MANAGERS_LABEL = "silver_managers"


def scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """A new, empty table store in the session's shared folder."""
    return TableStore(spark, new_run_folder(spark, purpose))
