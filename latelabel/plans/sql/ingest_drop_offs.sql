-- Typed drop-off rows of the accepted records.
SELECT received_at, trip_id, drop_off_at, "partition", "offset"
FROM drop_offs
