-- Mean absolute error of each model by hour of day of pick-up.
SELECT pr.model, c.pick_up_hour::INTEGER AS pick_up_hour, count(*)::BIGINT AS n,
       avg(abs(pr.prediction - c.duration)) AS mae
FROM predictions pr JOIN completed c USING (trip_id)
WHERE abs(pr.prediction - c.duration) IS NOT NULL
GROUP BY pr.model, c.pick_up_hour
