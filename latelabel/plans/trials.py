"""Questions answered by replaying a trip history: which settings, and what after a change?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelabel.learners.tree_history import restarts
from latelabel.plans import models
from latelabel.plans.backtest import replay, trip_features

#: Settings to try, by registered model: the setting's name and its values.
CANDIDATES = {"decision-tree": ("max_depth", [2, 5, 20]), "nearest-neighbors": ("k", [1, 5, 20])}
CANDIDATE_SCHEMA = "candidate string, model string, setting string, value int"


def tune_models(
    trips: DataFrame, model_specs: DataFrame, candidates: dict = CANDIDATES, days: int = 28
) -> DataFrame:
    """The error each candidate setting would have had over the last ``days`` of the history.

    Every candidate is replayed as if it were the registered model, all other
    settings as registered.  ``best`` marks the lowest error of each model;
    equal errors go to the lowest value.  Models that are not registered are
    left out.
    """
    tried, specs = [], []
    for spec in models.registry(model_specs):
        setting, values = candidates.get(spec["model"], (None, []))
        for value in values:
            name = f"{spec['model']} {setting}={value}"
            tried.append((name, spec["model"], setting, value))
            specs.append({**spec, "model": name, "params": {**spec["params"], setting: value}})
    names = trips.sparkSession.createDataFrame(tried, CANDIDATE_SCHEMA)
    if not specs:
        return names.select(
            "model", "setting", "value", F.lit(0).cast("long").alias("n"),
            F.lit(0.0).alias("mean_absolute_error"), F.lit(False).alias("best"),
        )
    featured = trip_features(trips)
    log, _ = replay(featured, specs)
    latest = featured.agg(F.max("pick_up_at")).scalar()
    recent = log.where((F.col("duration") >= 0) & (F.col("pick_up_at") >= latest - F.expr(f"INTERVAL {int(days)} DAYS")))
    errors = recent.groupBy(F.col("model").alias("candidate")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("duration"))).alias("mean_absolute_error"),
    )
    # One row per candidate.
    ranked = Window.partitionBy("model").orderBy(F.col("mean_absolute_error").asc_nulls_last(), "value")
    return names.join(errors, "candidate", "left").select(
        "model",
        "setting",
        "value",
        F.coalesce("n", F.lit(0)).alias("n"),
        "mean_absolute_error",
        (F.row_number().over(ranked) == 1).alias("best"),
    )


def tree_drift_report(trips: DataFrame, model_specs: DataFrame) -> DataFrame:
    """The decision tree's error per hour, and the leaves it restarted since the hour before.

    A leaf starts anew when its error has grown; an hour's row counts the
    restarts in force for its predictions that the previous row's did not have.
    With several trees registered, the first by name is replayed.
    """
    specs = [spec for spec in models.registry(model_specs) if spec["family"] == "tree"][:1]
    spark = trips.sparkSession
    if not specs:
        return spark.createDataFrame(
            [], "step_start timestamp, n bigint, mean_abs_error double, leaves_restarted bigint"
        )
    log, fitted = replay(trip_features(trips), specs)
    hours = log.where(F.col("duration") >= 0).groupBy("step_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("prediction") - F.col("duration"))).alias("mean_abs_error")
    )
    restarted = restarts(fitted[specs[0]["model"]].history).withColumnRenamed("step_end", "step_start")
    # At most two rows per hour.
    so_far = Window.orderBy("step_start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        hours.unionByName(restarted, allowMissingColumns=True)
        .withColumn("_total", F.coalesce(F.sum("restarted").over(so_far), F.lit(0)))
        .where(F.col("n").isNotNull())
    )
    before = F.lag("_total", 1, 0).over(Window.orderBy("step_start"))
    return counted.select("step_start", "n", "mean_abs_error", (F.col("_total") - before).alias("leaves_restarted"))
