-- Mean absolute error per model over every logged prediction of a completed trip.
SELECT pr.model, avg(abs(pr.prediction - c.duration)) AS mean_absolute_error
FROM predictions pr JOIN completed c USING (trip_id)
GROUP BY pr.model
