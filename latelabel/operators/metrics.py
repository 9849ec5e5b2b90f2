"""Model error and operations metrics over the joined event tables.

All metrics are aggregates with map-side partial aggregation.  Trends over
time never cross-join steps with trips: each trip contributes signed changes at
the steps where its own records arrive, and the steps are summed cumulatively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelabel.functions.time import hour_end, hour_start, seconds_between, step_start

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def prediction_times(predictions: DataFrame) -> DataFrame:
    """When the last model answered for each trip, and how many answers there were."""
    return predictions.groupBy("trip_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_predictions"),
    )


def trip_status(pick_ups: DataFrame, drop_offs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every pick-up row with its drop-off rows, last answer time and prediction lag."""
    last = prediction_times(predictions).select(
        "trip_id", F.col("received_at").alias("last_prediction_at")
    )
    joined = (
        pick_ups.select("trip_id", F.col("received_at").alias("pick_up_received_at"))
        .join(drop_offs.select("trip_id", "drop_off_at"), "trip_id", "left")
        .join(last, "trip_id", "left")
    )
    return joined.select(
        "trip_id",
        "pick_up_received_at",
        "drop_off_at",
        "last_prediction_at",
        seconds_between(F.col("pick_up_received_at"), F.col("last_prediction_at")).alias(
            "prediction_lag"
        ),
        F.col("drop_off_at").isNotNull().alias("completed"),
    )


def ops_perf(status: DataFrame) -> DataFrame:
    """One row: mean prediction lag, trips completed and trips in progress."""
    return status.agg(
        F.avg("prediction_lag").alias("prediction_lag"),
        F.count("drop_off_at").alias("trips_completed"),
        (F.count(F.lit(1)) - F.count("drop_off_at")).alias("trips_in_progress"),
    )


def model_perf(errors: DataFrame) -> DataFrame:
    """Cumulative mean absolute error per model."""
    return errors.groupBy("model").agg(F.avg("abs_error").alias("mean_absolute_error"))


def model_perf_by_day(errors: DataFrame) -> DataFrame:
    known = errors.where(F.col("abs_error").isNotNull())
    return known.groupBy("model", F.to_date("drop_off_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae")
    )


def model_perf_by_hour(errors: DataFrame) -> DataFrame:
    known = errors.where(F.col("abs_error").isNotNull())
    return known.groupBy("model", "pick_up_hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae")
    )


def model_perf_trend(errors: DataFrame, step_seconds: int = 3600) -> DataFrame:
    """Cumulative MAE per model at the end of each step with errors, and its change.

    Errors are first reduced to (sum, count) per model and step, so the
    running window only sees one row per step.
    """
    known = errors.where(F.col("abs_error").isNotNull())
    per_step = known.groupBy(
        "model", step_start(F.col("drop_off_at"), step_seconds).alias("step_start")
    ).agg(F.sum("abs_error").alias("_s"), F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("model").orderBy("step_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = per_step.select(
        "model",
        "step_start",
        F.sum("_n").over(running).alias("n_to_date"),
        (F.sum("_s").over(running) / F.sum("_n").over(running)).alias("mae_to_date"),
    )
    previous = Window.partitionBy("model").orderBy("step_start")
    return out.withColumn(
        "mae_change", F.col("mae_to_date") - F.lag("mae_to_date").over(previous)
    )


def model_lag(predictions: DataFrame, first_seen_pick_ups: DataFrame) -> DataFrame:
    """Per model: seconds from the trip's first pick-up record to each prediction."""
    starts = first_seen_pick_ups.select("trip_id", F.col("received_at").alias("_picked"))
    lag = seconds_between(F.col("_picked"), F.col("received_at"))
    return (
        predictions.select("trip_id", "model", "received_at")
        .join(starts, "trip_id", "inner")
        .withColumn("_lag", lag)
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_lag").alias("mean_lag"),
            F.max("_lag").alias("max_lag"),
        )
    )


def _quantile_rows(values: DataFrame, col: str, out_col: str, quantiles, group: list[str]):
    qs = [float(q) for q in quantiles]
    agg = values.where(F.col(col).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("_qv"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        *group,
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"),
        "_qv",
        "n",
    ).select(*group, "quantile", F.col("_qv")[F.col("_i")].alias(out_col), "n")


def lag_quantiles(status: DataFrame, quantiles=DEFAULT_QUANTILES) -> DataFrame:
    """Approximate quantiles of prediction lag; one row per quantile, even when empty."""
    return _quantile_rows(status, "prediction_lag", "prediction_lag", quantiles, [])


def error_quantiles(errors: DataFrame, quantiles=DEFAULT_QUANTILES) -> DataFrame:
    """Approximate quantiles of each model's absolute error."""
    return _quantile_rows(errors, "abs_error", "abs_error", quantiles, ["model"])


def _micros(ts):
    return F.unix_micros(ts).cast("decimal(38,0)")


def ops_perf_trend(pick_ups: DataFrame, drop_offs: DataFrame, predictions: DataFrame) -> DataFrame:
    """The operations summary at every hour boundary, replaying records by arrival.

    For one trip, with m pick-up rows, k drop-off rows (c of them timed), the
    sum S of pick-up receipt times and the last answer time L, all counted
    before a boundary T, the summary rows of the trip are::

        rows = m * max(1, k)          completed = m * c
        lag_n = rows if L else 0      lag_sum = max(1, k) * (m * L - S) if L else 0

    These change only at the trip's own arrival hours.  Each trip therefore
    emits the change of its contribution at those hours; changes are summed per
    hour and accumulated along the dense hour range.  Times are kept as exact
    integer microseconds until the final division.
    """
    events = (
        pick_ups.select(
            "trip_id",
            hour_end(F.col("received_at")).alias("step_end"),
            F.lit(1).cast("long").alias("dm"),
            _micros(F.col("received_at")).alias("ds"),
            F.lit(0).cast("long").alias("dk"),
            F.lit(0).cast("long").alias("dc"),
            F.lit(None).cast("decimal(38,0)").alias("last"),
        )
        .unionByName(
            drop_offs.select(
                "trip_id",
                hour_end(F.col("received_at")).alias("step_end"),
                F.lit(0).cast("long").alias("dm"),
                F.lit(0).cast("decimal(38,0)").alias("ds"),
                F.lit(1).cast("long").alias("dk"),
                F.when(F.col("drop_off_at").isNotNull(), 1).otherwise(0).cast("long").alias("dc"),
                F.lit(None).cast("decimal(38,0)").alias("last"),
            )
        )
        .unionByName(
            predictions.select(
                "trip_id",
                hour_end(F.col("received_at")).alias("step_end"),
                F.lit(0).cast("long").alias("dm"),
                F.lit(0).cast("decimal(38,0)").alias("ds"),
                F.lit(0).cast("long").alias("dk"),
                F.lit(0).cast("long").alias("dc"),
                _micros(F.col("received_at")).alias("last"),
            )
        )
    )
    per_step = events.groupBy("trip_id", "step_end").agg(
        F.sum("dm").alias("dm"),
        F.sum("ds").alias("ds"),
        F.sum("dk").alias("dk"),
        F.sum("dc").alias("dc"),
        F.max("last").alias("last"),
    )
    upto = Window.partitionBy("trip_id").orderBy("step_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state = per_step.select(
        "trip_id",
        "step_end",
        F.sum("dm").over(upto).alias("m"),
        F.sum("ds").over(upto).alias("s"),
        F.sum("dk").over(upto).alias("k"),
        F.sum("dc").over(upto).alias("c"),
        F.max("last").over(upto).alias("l"),
    )
    k1 = F.greatest(F.col("k"), F.lit(1))
    has_lag = F.col("l").isNotNull() & (F.col("m") > 0)
    contrib = state.select(
        "trip_id",
        "step_end",
        (F.col("m") * k1).alias("rows"),
        (F.col("m") * F.col("c")).alias("completed"),
        F.when(has_lag, F.col("m") * k1).otherwise(0).cast("long").alias("lag_n"),
        F.when(has_lag, k1.cast("decimal(38,0)") * (F.col("m") * F.col("l") - F.col("s")))
        .otherwise(F.lit(0).cast("decimal(38,0)"))
        .alias("lag_sum"),
    )
    prev = Window.partitionBy("trip_id").orderBy("step_end")
    deltas = contrib.select(
        "step_end",
        *[
            (F.col(c) - F.coalesce(F.lag(c).over(prev), F.lit(0))).alias(c)
            for c in ("rows", "completed", "lag_n", "lag_sum")
        ],
    ).groupBy("step_end").agg(*[F.sum(c).alias(c) for c in ("rows", "completed", "lag_n", "lag_sum")])

    times = (
        pick_ups.select("received_at")
        .unionByName(drop_offs.select("received_at"))
        .unionByName(predictions.select("received_at"))
        .agg(F.min("received_at").alias("_lo"), F.max("received_at").alias("_hi"))
    )
    last_boundary = F.when(
        hour_start(F.col("_hi")) == F.col("_hi"), F.col("_hi")
    ).otherwise(hour_end(F.col("_hi")))
    steps = times.where(F.col("_lo").isNotNull()).select(
        F.explode(
            F.sequence(hour_end(F.col("_lo")), last_boundary, F.expr("INTERVAL 1 HOUR"))
        ).alias("step_end")
    )
    # The hour table grows with the time span only; one running window over it.
    total = Window.orderBy("step_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = steps.join(deltas, "step_end", "left").select(
        "step_end",
        *[F.coalesce(F.sum(c).over(total), F.lit(0)).alias(c) for c in ("rows", "completed", "lag_n", "lag_sum")],
    )
    return filled.select(
        "step_end",
        F.when(
            F.col("lag_n") > 0,
            (F.col("lag_sum") / F.col("lag_n")).cast("double") / F.lit(1_000_000.0),
        ).alias("prediction_lag"),
        F.col("completed").cast("long").alias("trips_completed"),
        (F.col("rows") - F.col("completed")).cast("long").alias("trips_in_progress"),
    )
