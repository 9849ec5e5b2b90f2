"""Record acceptance and field decoding of the three topics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from latelabel.sources import topics
from tests.conftest import records, rows_of, ts

T0 = ts("2026-03-02T08:00:00")


def test_rejection_reasons_in_order(spark):
    # Made-up records covering each rejection reason.
    raw = records(
        spark,
        [
            (None, {"pickup_datetime": "2026-03-02T08:00:00"}, 0, 0, T0),
            (b"00\xff1", {"pickup_datetime": "2026-03-02T08:00:00"}, 0, 1, T0),
            ("000000002", b'{"pickup_datetime": "\xc3"}', 0, 2, T0),
            ("000000003", '{"pickup_datetime": "2026-03-02T08:0', 0, 3, T0),
            ("000000004", '{"passenger_count": NaN}', 0, 4, T0),
            ("000000005", "[1, 2]", 0, 5, T0),
            ("000000006", '{"a": 1} trailing', 0, 6, T0),
            ("000000007", {"pickup_datetime": "2026-03-02T08:00:00"}, 0, 7, T0),
        ],
    )
    out = topics.rejected_records(raw, topics.PICK_UPS)
    assert rows_of(out, "offset", "reason") == [
        (0, "null_key"),
        (1, "key_not_utf8"),
        (2, "value_not_utf8"),
        (3, "value_not_json"),
        (4, "value_not_json"),
        (5, "value_not_json"),
        (6, "value_not_json"),
    ]
    assert rows_of(topics.decode_pick_ups(raw), "offset") == [(7,)]


def test_prediction_key_format(spark):
    value = {"features": {"passenger_count": 1}, "prediction": 1.0}
    raw = records(
        spark,
        [
            ("000000001#linear", value, 0, 0, T0),
            ("000000001", value, 0, 1, T0),
            ("000000001#", value, 0, 2, T0),
            ("a#b#c", value, 0, 3, T0),
            ("000000000#decision-tree", value, 0, 4, T0),
        ],
    )
    rejected = topics.rejected_records(raw, topics.PREDICTIONS)
    assert rows_of(rejected, "offset", "reason") == [(1, "key_format"), (2, "key_format"), (3, "key_format")]
    accepted = topics.decode_predictions(raw)
    assert rows_of(accepted, "trip_id", "model") == [
        ("000000000", "decision-tree"),
        ("000000001", "linear"),
    ]


def test_pick_up_fields(spark):
    raw = records(
        spark,
        [
            ("1", {"pickup_datetime": "2026-03-02T08:00:00", "passenger_count": "2",
                   "pickup_longitude": "-73.5", "pickup_latitude": None, "extra": [1]}, 0, 0, T0),
            ("2", {"pickup_datetime": "2026-03-02T08:00:00.250000", "passenger_count": 3}, 0, 1, T0),
            ("3", {"pickup_datetime": "", "passenger_count": "x"}, 0, 2, T0),
            ("4", {"pickup_datetime": "2026-03-05T216:30:58"}, 0, 3, T0),
        ],
    )
    got = {r["trip_id"]: r for r in topics.decode_pick_ups(raw).collect()}
    assert got["1"]["passenger_count"] == 2
    assert got["1"]["pick_up_longitude"] == -73.5
    assert got["1"]["pick_up_latitude"] is None
    assert got["1"]["drop_off_longitude"] is None
    assert got["1"]["pick_up_at"] == ts("2026-03-02T08:00:00").replace(tzinfo=None)
    assert got["2"]["pick_up_at"] == dt.datetime(2026, 3, 2, 8, 0, 0, 250000)
    assert got["3"]["pick_up_at"] is None and got["3"]["passenger_count"] is None
    assert got["4"]["pick_up_at"] is None


def test_pick_up_fields_are_read_at_once_in_every_form(spark):
    # Made-up values: numbers as strings, with fractions or exponents, out of range, and of other types.
    forms = ["-73.5", '"-73.5"', '"1.5d"', "1e999", '"NaN"', "true", "3.0", "7", '" 8 "', "2.5", "99999999999", "null", "[1]", '{"a": 1}']
    values = [f'{{"passenger_count": {v}, "pickup_longitude": {v}, "pickup_datetime": "2026-03-02T08:00:00"}}' for v in forms]
    raw = records(spark, [(str(i), v, 0, i, T0) for i, v in enumerate(values)])
    out = topics.decode_pick_ups(raw)
    got = out.orderBy("offset").select("passenger_count", "pick_up_longitude", "pick_up_at").collect()
    assert [r[0] for r in got] == [None] * 6 + [3, 7, 8] + [None] * 5
    assert [r[1] for r in got] == [-73.5, -73.5, None, None, None, None, 3.0, 7.0, 8.0, 2.5, 99999999999.0, None, None, None]
    assert all(r[2] == dt.datetime(2026, 3, 2, 8) for r in got)
    assert "from_json" in out._jdf.queryExecution().optimizedPlan().toString()


def test_drop_off_reads_only_its_field(spark):
    raw = records(
        spark,
        [
            ("1", {"drop_off_datetime": "2026-03-02T08:14:10"}, 0, 0, T0),
            ("2", {"dropoff_datetime": "2026-03-02T08:14:10"}, 0, 1, T0),
        ],
    )
    got = {r["trip_id"]: r["drop_off_at"] for r in topics.decode_drop_offs(raw).collect()}
    assert got == {"1": dt.datetime(2026, 3, 2, 8, 14, 10), "2": None}


def test_copies_count_once_retries_stay(spark):
    value = {"drop_off_datetime": "2026-03-02T08:14:10"}
    raw = records(
        spark,
        [
            ("1", value, 0, 0, T0),
            ("1", value, 0, 0, T0),  # captured twice
            ("1", value, 0, 1, T0),  # producer retry at a new offset
        ],
    )
    assert topics.decode_drop_offs(raw).count() == 2


def test_features_of_prediction_log(spark):
    raw = records(
        spark,
        [
            ("1#m", {"features": {"passenger_count": 2, "is_weekend": True, "l1_distance": None,
                                  "hour_cos": 0.5}, "prediction": 12.5}, 0, 0, T0),
            ("2#m", {"features": [1, 2], "prediction": 3}, 0, 1, T0),
        ],
    )
    got = {r["trip_id"]: r for r in topics.decode_predictions(raw).collect()}
    f = got["1"]["features"]
    assert (f["passenger_count"], f["is_weekend"], f["l1_distance"], f["hour_cos"], f["hour_sin"]) == (
        2, True, None, 0.5, None)
    assert got["1"]["prediction"] == 12.5
    assert got["2"]["features"] is None and got["2"]["prediction"] == 3.0


def test_trip_events_round_trip(spark):
    from latelabel.sources.trips import encode_trip_events, split_trip_events

    # Made-up trips: one normal, one without a duration, one with a NULL coordinate.
    trips = spark.createDataFrame(
        [
            (7, 2, dt.datetime(2026, 1, 5, 8, 0, 0), 1, -73.98, 40.75, -73.95, 40.77, "N", 600),
            (12345678901, 1, dt.datetime(2026, 1, 5, 9, 30, 0), None, None, 40.7, -73.9, 40.8, "Y", None),
            (8, 1, dt.datetime(2026, 1, 5, 10, 0, 0), 3, -73.9, 40.7, -73.9, 40.7, "N", -30),
        ],
        "trip_no bigint, vendor_id int, pickup_datetime timestamp, passenger_count int, "
        "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
        "dropoff_latitude double, store_and_fwd_flag string, duration bigint",
    )
    events = split_trip_events(trips)
    ids = sorted({r["trip_id"] for r in events.collect()})
    assert ids == ["000000007", "000000008", "12345678901"]
    records = encode_trip_events(events)
    raw = records.select("key", "value", F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), "timestamp", "topic")
    pu = topics.decode_pick_ups(raw.where(F.col("topic") == "pick-ups").drop("topic"))
    do = topics.decode_drop_offs(raw.where(F.col("topic") == "drop-offs").drop("topic"))
    cols = ["trip_id", "pick_up_at", "passenger_count", "pick_up_longitude", "pick_up_latitude",
            "drop_off_longitude", "drop_off_latitude"]
    expected = events.where(F.col("kind") == "pick_up").withColumnRenamed("event_at", "pick_up_at")
    assert rows_of(pu, *cols) == rows_of(expected, *cols)
    ends = rows_of(do, "trip_id", "drop_off_at")
    assert ends == [("000000007", dt.datetime(2026, 1, 5, 8, 10, 0)),
                    ("000000008", dt.datetime(2026, 1, 5, 9, 59, 30))]


def test_integer_field_is_strict(spark):
    values = [("a", 2), ("b", "7"), ("c", 2.5), ("d", True), ("e", "x"), ("f", " 3 "), ("g", None)]
    raw = records(spark, [(k, {"passenger_count": v}, 0, i, T0) for i, (k, v) in enumerate(values)])
    got = {r["trip_id"]: r["passenger_count"] for r in topics.decode_pick_ups(raw).collect()}
    assert got == {"a": 2, "b": 7, "c": None, "d": None, "e": None, "f": 3, "g": None}


def test_logged_features_are_read_at_once(spark):
    # Each read of a parsed value costs about as much as parsing it, so six features must not take six reads.
    raw = records(spark, [("1#m", {"features": {"passenger_count": 2}, "prediction": 1}, 0, 0, T0)])
    plan = topics.typed_records(raw, topics.PREDICTIONS)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.count("try_variant_get(") <= 4  # the value's end, the features, and the prediction's text where it is checked and cast


def test_logged_passenger_count_is_strict(spark):
    values = [2, "7", 2.5, True, "x", " 3 ", None, {}]
    raw = records(spark, [(f"{i}#m", {"features": {"passenger_count": v}}, 0, i, T0) for i, v in enumerate(values)])
    got = {int(r["trip_id"]): r["features"]["passenger_count"] for r in topics.decode_predictions(raw).collect()}
    assert [got[i] for i in range(len(values))] == [2, 7, None, None, None, 3, None, None]
