-- Mean prediction lag, trips completed and trips in progress over every pick-up row.
SELECT avg((epoch_us(pt.last_at) - epoch_us(pu.received_at)) / 1000000.0) AS prediction_lag,
       count(d.drop_off_at)::BIGINT AS trips_completed,
       (count(*) - count(d.drop_off_at))::BIGINT AS trips_in_progress
FROM pick_ups pu
LEFT JOIN drop_offs d USING (trip_id)
LEFT JOIN (SELECT trip_id, max(received_at) AS last_at FROM predictions GROUP BY trip_id) pt USING (trip_id)
