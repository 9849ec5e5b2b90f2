-- Seconds from logging each sample's prediction to receiving its drop-off, per model.
SELECT model, count(*)::BIGINT AS n,
       avg((epoch_us(drop_off_received_at) - epoch_us(predicted_at)) / 1000000.0) AS mean_wait,
       max((epoch_us(drop_off_received_at) - epoch_us(predicted_at)) / 1000000.0) AS max_wait,
       count(*) FILTER (WHERE (epoch_us(drop_off_received_at) - epoch_us(predicted_at)) / 1000000.0 < 0)::BIGINT AS after_outcome
FROM samples
GROUP BY model
