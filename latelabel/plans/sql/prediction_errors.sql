-- Absolute error of every logged prediction against each completed-trip row of its trip.
SELECT pr.trip_id, pr.model, pr.prediction, c.duration, c.drop_off_at,
       c.pick_up_hour::INTEGER AS pick_up_hour, abs(pr.prediction - c.duration) AS abs_error
FROM predictions pr JOIN completed c USING (trip_id)
