"""Replays of the shared histories: errors, tuning, drift and serving in order of arrival."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from latelabel.plans import reports
from latelabel.plans.arrivals import serve_replay, served_trips
from latelabel.plans.trials import tune_models
from latelabel.sources.tables import Tables


def _recent_errors(log, days):
    since = log["step_start"].max() - np.timedelta64(days, "D")
    rows = log[(log["duration"] >= 0) & (log["step_start"] >= since)]
    return (rows["prediction"] - rows["duration"]).abs().groupby(rows["model"]).mean(), rows


def test_backtest_beats_the_running_mean_and_writes_its_tables(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    log = reports.backtest(spark, folder, str(tmp_path / "run")).toPandas()
    errors, rows = _recent_errors(log, 28)
    trips = log[(log["model"] == log["model"].iloc[0]) & (log["duration"] >= 0)]
    ended = trips["step_start"] + trips["duration"].to_numpy().astype("timedelta64[s]")
    baseline = []
    for step, group in rows[rows["model"] == log["model"].iloc[0]].groupby("step_start"):
        baseline += (group["duration"] - trips["duration"][ended < step].mean()).abs().tolist()
    assert len(errors) == 3 and errors.max() < np.mean(baseline)
    written = reports.backtest_errors(spark, folder, str(tmp_path / "run")).toPandas()
    assert written["n"].sum() == log["duration"].notna().sum()


def test_a_candidate_with_the_registered_settings_has_the_backtest_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, folder)
    tried = tune_models(t.trips, t.model_specs, {"nearest-neighbors": ("k", [5, 2])}, days=4000).collect()
    log = reports.backtest(spark, folder).where((F.col("model") == "nearest-neighbors") & (F.col("duration") >= 0))
    n, error = log.agg(F.count("*"), F.avg(F.abs(F.col("prediction") - F.col("duration")))).first()
    by_value = {r["value"]: r for r in tried}
    assert by_value[5]["n"] == n and by_value[5]["mean_absolute_error"] == pytest.approx(error)
    assert [r["value"] for r in tried if r["best"]] == [min(by_value, key=lambda v: by_value[v]["mean_absolute_error"])]


def test_leaves_restart_after_traffic_changes(spark, data_dir):
    report = reports.tree_drift_report(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    changed = report["step_start"] >= np.datetime64("2026-05-04")
    assert report["leaves_restarted"][changed].sum() > report["leaves_restarted"][~changed].sum()
    assert report["step_start"].is_unique and (report["n"] > 0).all()


def test_serving_uses_only_what_had_arrived(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    cut = t.pick_ups.select(F.percentile_approx("received_at", 0.6)).scalar()
    whole = serve_replay(t.pick_ups, t.drop_offs, t.model_specs).toPandas()
    early = serve_replay(
        t.pick_ups.where(F.col("received_at") <= cut), t.drop_offs.where(F.col("received_at") <= cut), t.model_specs
    ).toPandas()
    both = early.merge(whole, on=["trip_id", "model"], suffixes=("", "_later"))
    assert len(both) == len(early) > 500
    assert (both["n_seen"] == both["n_seen_later"]).all() and (both["features"] == both["features_later"]).all()
    assert np.allclose(both["prediction"], both["prediction_later"]) and (both["prediction"] > 0).mean() > 0.9
    known = served_trips(t.pick_ups, t.drop_offs).toPandas()["known_at"].dropna()
    for row in whole.iloc[::50].itertuples():
        assert row.n_seen == (known < row.step_start).sum()
