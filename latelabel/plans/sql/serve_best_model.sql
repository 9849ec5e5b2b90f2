-- Per trip, the prediction of the model with the lowest error over outcomes received before the trip.
SELECT trip_id, model, prediction, error_to_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id
        ORDER BY CASE WHEN error_to_date <= lowest * (1 + 1e-9) THEN 0 ELSE 1 END, model) AS place
    FROM (
        SELECT *, min(error_to_date) OVER (PARTITION BY trip_id) AS lowest
        FROM (
            SELECT pr.trip_id, pr.model, any_value(pr.prediction) AS prediction,
                   avg(abs(o.prediction - o.duration)) AS error_to_date
            FROM first_predictions pr
            JOIN first_pick_ups p USING (trip_id)
            LEFT JOIN (
                SELECT s.model, s.prediction, s.duration,
                       greatest(sp.received_at, s.predicted_at, s.drop_off_received_at) AS known_at
                FROM samples s JOIN first_pick_ups sp USING (trip_id)
                WHERE s.prediction IS NOT NULL
            ) o ON o.model = pr.model AND o.known_at < p.received_at
            WHERE pr.prediction IS NOT NULL
            GROUP BY pr.trip_id, pr.model
        )
    )
)
WHERE place = 1
