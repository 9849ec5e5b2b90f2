-- Mean absolute error of each model per UTC day of drop-off.
SELECT pr.model, CAST(c.drop_off_at AS DATE) AS day, count(*)::BIGINT AS n,
       avg(abs(pr.prediction - c.duration)) AS mae
FROM predictions pr JOIN completed c USING (trip_id)
WHERE abs(pr.prediction - c.duration) IS NOT NULL
GROUP BY pr.model, CAST(c.drop_off_at AS DATE)
