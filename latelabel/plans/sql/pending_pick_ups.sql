-- Pick-up rows of trips that no accepted prediction names.
SELECT received_at, trip_id, pick_up_at, passenger_count, pick_up_longitude, pick_up_latitude,
       drop_off_longitude, drop_off_latitude, "partition", "offset"
FROM pick_ups p
WHERE NOT EXISTS (SELECT 1 FROM predictions pr WHERE pr.trip_id = p.trip_id)
