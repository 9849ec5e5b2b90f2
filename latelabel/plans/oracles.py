"""Reference SQL (DuckDB dialect) stating what some reports return.

Each report's SQL lives in ``sql/<report>.sql`` beside this module and runs
after the shared decoding steps of ``sql/topic_decoding.sql``, over tables
registered under their own names (``pick_up_events``, ``drop_off_events``,
``prediction_events``).  The tests compare the Spark reports with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
REPORTS_WITH_SQL = (
    "model_perf",
    "ops_perf",
    "hourly_speed",
    "model_perf_by_hour",
    "topic_quality_report",
    "scaler_state",
    "label_wait",
    "first_seen_pick_ups",
    "pending_pick_ups",
    "orphan_drop_offs",
    "open_trips",
    "completed_trips",
    "trip_status",
    "prediction_times",
    "duplicate_predictions",
    "model_lag",
    "model_perf_by_day",
    "ingest_pick_ups",
    "ingest_drop_offs",
    "distance_features",
    "cyclic_features",
    "trip_features",
    "prediction_errors",
    "features_snapshot",
    "features_point_in_time",
    "event_timeline",
    "merge_trip_state",
    "quarantine_bad_records",
    "model_perf_trend",
    "ops_perf_trend",
    "scaler_states_by_step",
    "split_trip_events",
    "ingest_predictions",
    "learning_queue",
    "training_samples",
    "knn_predictions",
    "logged_vs_point_in_time",
    "scaled_regressor",
    "serve_best_model",
)

# Streaming queries whose final result equals a batch report, and that report.
STREAMS_AS_REPORTS = {
    "stream_first_seen": "first_seen_pick_ups",
    "stream_completed_trips": "completed_trips",
    "stream_learning_queue": "learning_queue",
    "stream_prediction_errors": "prediction_errors",
    "stream_hourly_speed": "hourly_speed",
    "stream_model_perf": "model_perf",
    "stream_model_perf_trend": "model_perf_trend",
    "stream_ops_perf": "ops_perf",
    "stream_trip_state": "merge_trip_state",
    "monitor_models": "monitor_models",
    "stream_features": "stream_features",
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(report: str) -> str:
    """Complete SQL of one report: the decoding steps, then the report itself."""
    decoding = _strip_comments((SQL_DIR / "topic_decoding.sql").read_text())
    body = _strip_comments((SQL_DIR / f"{report}.sql").read_text())
    return f"WITH {decoding.strip()}\n{body.strip()}\n"


def all_reference_sql() -> dict[str, str]:
    """Reference SQL by query name, streaming queries included."""
    out = {name: reference_sql(name) for name in REPORTS_WITH_SQL}
    out.update({stream: reference_sql(report) for stream, report in STREAMS_AS_REPORTS.items()})
    return out
