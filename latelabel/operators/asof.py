"""Point-in-time aggregates: for each query row, aggregates of the history rows
with the same key whose time is strictly earlier.

A window partitioned by the key alone would put all rows of a key (for example
one of 24 hours of the day) in one task, and a range join would compare every
query with every history row.  Time is therefore cut into fixed buckets:

* history is pre-aggregated per (key, bucket) and accumulated over the buckets
  that hold rows; one far-off date adds one bucket, and the table has at most a
  row per bucket of the time covered, however many rows there are;
* inside one (key, bucket) the query rows and the history rows are merged in a
  window ordered by (time, kind), queries first on equal times, which gives the
  strictly-earlier part of the query's own bucket.

Finer buckets make the window partitions smaller and the prefix table larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE = {"sum": lambda a, b: a + b, "min": F.least, "max": F.greatest}


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def prior_aggregates(
    queries: DataFrame,
    history: DataFrame,
    key: str | None,
    query_time: str,
    history_time: str,
    aggregates: dict[str, tuple[str, Column]],
    count_col: str = "prior_count",
    bucket_seconds: int = 60,
) -> DataFrame:
    """``queries`` plus one column per aggregate over strictly earlier history.

    ``aggregates`` maps an output name to (``sum`` | ``min`` | ``max``, a column
    of ``history``).  ``count_col`` counts the earlier history rows.  With
    ``key=None`` all rows share one key.  History rows with a NULL key or time
    are ignored; a query with a NULL key or time sees no history (sums and
    counts 0, minima and maxima NULL).
    """
    key_col = F.col(key) if key else F.lit(0)
    names = list(aggregates)
    q = (
        queries.withColumn("_k", key_col)
        .withColumn("_t", F.col(query_time))
        .withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
        .withColumn("_kind", F.lit(0))
    )
    hist_key = F.col(key) if key else F.lit(0)
    h = (
        history.where(hist_key.isNotNull() & F.col(history_time).isNotNull())
        .select(
            hist_key.alias("_k"),
            F.col(history_time).alias("_t"),
            *[col.alias(f"_v_{name}") for name, (_, col) in aggregates.items()],
        )
        .withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
        .withColumn("_kind", F.lit(1))
    )

    # Strictly-earlier history inside the query's own bucket.
    placed = F.col("_k").isNotNull() & F.col("_b").isNotNull()
    merged = q.where(placed).unionByName(h, allowMissingColumns=True)
    in_bucket = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = [F.sum("_kind").over(in_bucket).alias("_in_cnt")]
    for name, (kind, _) in aggregates.items():
        running.append(_AGG[kind](f"_v_{name}").over(in_bucket).alias(f"_in_{name}"))
    q_rows = merged.select("*", *running).where(F.col("_kind") == 0)
    q_rows = q_rows.drop(*[f"_v_{name}" for name in names])

    # Aggregates of all earlier buckets, for each bucket that holds rows.
    per_bucket = h.groupBy("_k", "_b").agg(
        F.count(F.lit(1)).alias("_bc"),
        *[_AGG[kind](f"_v_{name}").alias(f"_bv_{name}") for name, (kind, _) in aggregates.items()],
    )
    present = q.select("_k", "_b").where(placed).unionByName(h.select("_k", "_b")).distinct()
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = present.join(per_bucket, ["_k", "_b"], "left").select(
        "_k",
        "_b",
        F.sum("_bc").over(before).alias("_pre_cnt"),
        *[
            _AGG[kind](f"_bv_{name}").over(before).alias(f"_pre_{name}")
            for name, (kind, _) in aggregates.items()
        ],
    )
    # Queries without a key or time see no history and take no part in a window.
    out = q_rows.join(prefix, ["_k", "_b"], "left").unionByName(q.where(~placed), allowMissingColumns=True)
    has_time = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    cols = [
        F.when(has_time, F.coalesce("_pre_cnt", F.lit(0)) + F.col("_in_cnt"))
        .otherwise(0)
        .cast("long")
        .alias(count_col)
    ]
    for name, (kind, _) in aggregates.items():
        pre, inb = F.col(f"_pre_{name}"), F.col(f"_in_{name}")
        if kind == "sum":
            value = F.coalesce(pre, F.lit(0)) + F.coalesce(inb, F.lit(0))
            cols.append(F.when(has_time, value).otherwise(F.lit(0)).alias(name))
        else:
            value = F.coalesce(_COMBINE[kind](pre, inb), pre, inb)
            cols.append(F.when(has_time, value).alias(name))
    drop = ["_k", "_t", "_b", "_kind", "_in_cnt", "_pre_cnt"]
    drop += [f"_in_{n}" for n in names] + [f"_pre_{n}" for n in names]
    return out.select("*", *cols).drop(*drop)


def prior_sum_count(
    queries: DataFrame,
    history: DataFrame,
    key: str,
    query_time: str,
    history_time: str,
    value: str,
    bucket_seconds: int = 60,
    sum_col: str = "prior_sum",
    count_col: str = "prior_count",
) -> DataFrame:
    """Sum and count of strictly earlier history values with the same key.

    History rows with a NULL value are ignored.
    """
    kept = history.where(F.col(value).isNotNull())
    return prior_aggregates(
        queries,
        kept,
        key,
        query_time,
        history_time,
        {sum_col: ("sum", F.col(value).cast("double"))},
        count_col=count_col,
        bucket_seconds=bucket_seconds,
    )
