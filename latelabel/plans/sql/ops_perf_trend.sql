-- The operations summary at every hour boundary, over the records received strictly before it.
SELECT s.step_end, o.prediction_lag, o.trips_completed, o.trips_in_progress
FROM (
    SELECT unnest(generate_series(
        date_trunc('hour', lo) + INTERVAL 1 HOUR,
        CASE WHEN date_trunc('hour', hi) = hi THEN hi ELSE date_trunc('hour', hi) + INTERVAL 1 HOUR END,
        INTERVAL 1 HOUR)) AS step_end
    FROM (SELECT min(received_at) AS lo, max(received_at) AS hi FROM (
          SELECT received_at FROM pick_ups UNION ALL SELECT received_at FROM drop_offs
          UNION ALL SELECT received_at FROM predictions))
) s,
LATERAL (
    SELECT avg((epoch_us(pt.last_at) - epoch_us(pu.received_at)) / 1000000.0) AS prediction_lag,
           count(d.drop_off_at)::BIGINT AS trips_completed,
           (count(pu.trip_id) - count(d.drop_off_at))::BIGINT AS trips_in_progress
    FROM (SELECT * FROM pick_ups WHERE received_at < s.step_end) pu
    LEFT JOIN (SELECT * FROM drop_offs WHERE received_at < s.step_end) d USING (trip_id)
    LEFT JOIN (SELECT trip_id, max(received_at) AS last_at FROM predictions
               WHERE received_at < s.step_end GROUP BY trip_id) pt USING (trip_id)
) o
