-- Every pick-up row with its drop-off rows, last answer time and prediction lag.
SELECT pu.trip_id, pu.received_at AS pick_up_received_at, d.drop_off_at,
       pt.last_at AS last_prediction_at,
       (epoch_us(pt.last_at) - epoch_us(pu.received_at)) / 1000000.0 AS prediction_lag,
       d.drop_off_at IS NOT NULL AS completed
FROM pick_ups pu
LEFT JOIN drop_offs d USING (trip_id)
LEFT JOIN (SELECT trip_id, max(received_at) AS last_at FROM predictions GROUP BY trip_id) pt USING (trip_id)
