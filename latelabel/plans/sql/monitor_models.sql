-- The monitoring table: MAE per model and the three operations figures.
SELECT 'mean_absolute_error' AS metric, pr.model, avg(abs(pr.prediction - c.duration)) AS value
FROM predictions pr JOIN completed c USING (trip_id)
GROUP BY pr.model
UNION ALL
SELECT unnest(['prediction_lag', 'trips_completed', 'trips_in_progress']) AS metric, NULL AS model,
       unnest([prediction_lag, trips_completed::DOUBLE, trips_in_progress::DOUBLE]) AS value
FROM (
    SELECT avg((epoch_us(pt.last_at) - epoch_us(pu.received_at)) / 1000000.0) AS prediction_lag,
           count(d.drop_off_at) AS trips_completed,
           count(*) - count(d.drop_off_at) AS trips_in_progress
    FROM pick_ups pu
    LEFT JOIN drop_offs d USING (trip_id)
    LEFT JOIN (SELECT trip_id, max(received_at) AS last_at FROM predictions GROUP BY trip_id) pt USING (trip_id)
)
