"""Forecasts know nothing from after their cutoff, and beat simply extending the current rate."""

import os

from pyspark.sql import functions as F

from starloom.plans import forecasts
from starloom.session import new_run_folder
from starloom.sources.feeds import before, read_feed


def test_points_forecast(spark, data_root):
    folder, past = os.path.join(data_root, "sf0.01"), new_run_folder(spark, "past")
    found = forecasts.final_points_forecast(spark, folder).toPandas().set_index(["competition_id", "team_id"]).sort_index()
    finished = found.dropna(subset=["final_points"])
    assert len(finished) > 50
    assert finished.error.abs().mean() < (finished.steady_points - finished.final_points).abs().mean()
    before(read_feed(spark, folder, "standings"), forecasts.MID_SEASON).write.parquet(f"{past}/standings.parquet")
    known = forecasts.final_points_forecast(spark, past).toPandas().set_index(["competition_id", "team_id"]).sort_index()
    assert known.index.equals(found.index) and (known.forecast_points - found.forecast_points).abs().max() < 1e-6


def test_top_scorer_forecast_names_one_player_each(spark, data_root):
    rows = forecasts.top_scorer_forecast(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len({r.competition_id for r in rows}) == len(rows) > 5
    assert sum(bool(r.correct) for r in rows) >= sum(bool(r.leader_correct) for r in rows) > 0
