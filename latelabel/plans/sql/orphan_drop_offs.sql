-- Drop-off rows whose trip has no accepted pick-up row.
SELECT received_at, trip_id, drop_off_at, "partition", "offset"
FROM drop_offs d
WHERE NOT EXISTS (SELECT 1 FROM pick_ups p WHERE p.trip_id = d.trip_id)
