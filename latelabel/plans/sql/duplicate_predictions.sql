-- Trip-model pairs logged more than once, with the spread of their predictions.
SELECT trip_id, model, count(*)::BIGINT AS records,
       count(DISTINCT prediction)::BIGINT AS distinct_predictions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_min(prediction, (epoch_us(received_at), "partition", "offset")) AS first_prediction
FROM predictions
GROUP BY trip_id, model
HAVING count(*) >= 2
