-- Latest receipt time and number of prediction rows per trip.
SELECT trip_id, max(received_at) AS received_at, count(*)::BIGINT AS n_predictions
FROM predictions
GROUP BY trip_id
