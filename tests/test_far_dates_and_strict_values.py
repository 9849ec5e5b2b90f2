"""Odd inputs: far-off dates, values of the wrong JSON type, tables stored as folders, late labels."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from latelabel.functions.decode import is_one_object, json_boolean, json_double, parsed_alone
from latelabel.operators.asof import prior_sum_count
from latelabel.sources.topics import read_topic
from tests.conftest import records, ts


def test_only_one_whole_object_is_accepted(spark):
    texts = {
        '{"a":1}': True, ' {"a":{"b":"}"}} \n': True, '{"a":{"b":2},"c":[{}]}': True, '{"a":1}{"b":2}': False,
        '{"a":1} x}': False, '{"a":1},{"b":2}': False, '{"a":1},"x":{"b":2}': False, '{"a":1}],{"b":2}': False, "[1]": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    accepted = is_one_object(F.col("t"), parsed_alone(F.col("t")))
    assert {r.t: r.ok for r in df.select("t", F.coalesce(accepted, F.lit(False)).alias("ok")).collect()} == texts


def test_values_of_another_type_are_null(spark):
    cases = [("true", None, True), ('"1.5d"', None, None), ('"yes"', None, None), ('"-2.5"', -2.5, None), ("1e3", 1000.0, None),
             ("-73.98", -73.98, None), ('"false"', None, False), ("null", None, None), ("1", 1.0, None)]
    df = spark.createDataFrame([(i, json.dumps({"v": 0}).replace("0", text)) for i, (text, _, _) in enumerate(cases)], "i int, t string")
    doc = F.parse_json("t")
    rows = df.select("i", json_double(doc, "$.v").alias("d"), json_boolean(doc, "$.v").alias("b")).orderBy("i").collect()
    assert [(r.d, r.b) for r in rows] == [(d, b) for _, d, b in cases]


def test_far_off_dates_cost_nothing(spark):
    times = ["1900-01-01T00:00:00", "1970-01-01T00:00:00", "2026-03-02T08:00:00", "2026-03-02T08:00:30", "9999-12-31T00:00:00"]
    rows = spark.createDataFrame([(1, ts(t), 1.0) for t in times] + [(1, None, 1.0), (None, ts(times[2]), 1.0)], "k int, at timestamp, v double")
    found = prior_sum_count(rows, rows, "k", "at", "at", "v").select("prior_count", "prior_sum").collect()
    assert sorted((r.prior_count, r.prior_sum) for r in found) == [(0, 0.0), (0, 0.0), (0, 0.0), (1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    rows = records(spark, [(f"{i}", "{}", 0, i, ts("2026-03-02T08:00:00")) for i in range(30)])
    folder = str(tmp_path / "pick_up_events.parquet")
    rows.repartition(3).write.parquet(folder)
    one = next(p for p in (tmp_path / "pick_up_events.parquet").iterdir() if p.suffix == ".parquet")

    def streamed(path, name):
        query = read_topic(spark, path, streaming=True).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        return spark.table(name).count()

    assert streamed(folder, "folder_rows") == 30
    assert streamed(str(one), "file_rows") == spark.read.parquet(str(one)).count()
    with pytest.raises(Exception, match="does not exist|FileNotFound|PATH_NOT_FOUND"):
        read_topic(spark, str(tmp_path / "missing.parquet"), streaming=True)
