-- Pick-up events of every trip row and drop-off events at pick-up time plus duration.
SELECT 'pick_up' AS kind, printf('%09d', trip_no) AS trip_id, timezone('UTC', pickup_datetime) AS event_at,
       passenger_count, pickup_longitude AS pick_up_longitude, pickup_latitude AS pick_up_latitude,
       dropoff_longitude AS drop_off_longitude, dropoff_latitude AS drop_off_latitude
FROM trips
UNION ALL
SELECT 'drop_off', printf('%09d', trip_no), timezone('UTC', pickup_datetime) + to_seconds(duration),
       NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM trips
WHERE pickup_datetime IS NOT NULL AND duration IS NOT NULL
