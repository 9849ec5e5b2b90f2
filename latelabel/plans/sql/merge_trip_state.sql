-- One row per trip seen in pick-ups or drop-offs: times, duration, scoring and status.
SELECT t.trip_id, f.received_at AS pick_up_received_at, f.pick_up_at, d.drop_off_at,
       (epoch_us(d.drop_off_at) - epoch_us(f.pick_up_at)) / 1000000.0 AS duration,
       coalesce(s.models_scored, 0)::BIGINT AS models_scored, s.last_prediction_at,
       CASE WHEN f.trip_id IS NULL THEN 'orphan' WHEN d.drop_off_at IS NOT NULL THEN 'completed' ELSE 'open' END AS status
FROM (SELECT trip_id FROM pick_ups UNION SELECT trip_id FROM drop_offs) t
LEFT JOIN first_pick_ups f USING (trip_id)
LEFT JOIN first_drop_offs d USING (trip_id)
LEFT JOIN (SELECT trip_id, count(DISTINCT model) AS models_scored, max(received_at) AS last_prediction_at
           FROM predictions GROUP BY trip_id) s USING (trip_id)
