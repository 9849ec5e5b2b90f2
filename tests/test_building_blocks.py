"""Global numbering and point-in-time aggregates against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from latelabel.operators.asof import prior_aggregates

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600])
def test_prior_aggregates_match_brute_force(spark, bucket_seconds):
    rnd = random.Random(bucket_seconds)
    hist = [
        (rnd.randrange(3), BASE + dt.timedelta(seconds=rnd.randrange(7200)), rnd.random())
        for _ in range(300)
    ]
    hist += [(1, hist[0][1], 0.5)]  # a tie in time with another history row
    queries = [
        (f"q{i}", rnd.randrange(3), BASE + dt.timedelta(seconds=rnd.randrange(7200)))
        for i in range(200)
    ]
    queries += [("q_tie", hist[0][0], hist[0][1]), ("q_null", None, BASE)]
    h = spark.createDataFrame(hist, "k int, t timestamp, v double")
    q = spark.createDataFrame(queries, "id string, k int, t timestamp")
    out = prior_aggregates(
        q, h, "k", "t", "t",
        {"s": ("sum", F.col("v")), "lo": ("min", F.col("v")), "hi": ("max", F.col("v"))},
        count_col="n", bucket_seconds=bucket_seconds,
    )
    got = {r["id"]: r for r in out.collect()}
    for qid, k, t in queries:
        earlier = [v for hk, ht, v in hist if k is not None and hk == k and ht < t]
        r = got[qid]
        assert r["n"] == len(earlier)
        assert r["s"] == pytest.approx(sum(earlier))
        assert r["lo"] == (min(earlier) if earlier else None)
        assert r["hi"] == (max(earlier) if earlier else None)
