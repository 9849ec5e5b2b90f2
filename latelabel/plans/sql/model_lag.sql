-- Seconds from a trip's first pick-up record to each of a model's predictions for it.
SELECT pr.model, count(*)::BIGINT AS n,
       avg((epoch_us(pr.received_at) - epoch_us(f.received_at)) / 1000000.0) AS mean_lag,
       max((epoch_us(pr.received_at) - epoch_us(f.received_at)) / 1000000.0) AS max_lag
FROM predictions pr JOIN first_pick_ups f USING (trip_id)
GROUP BY pr.model
