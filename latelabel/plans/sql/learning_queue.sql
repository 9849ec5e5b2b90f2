-- Every logged prediction joined to every completed-trip row of its trip, features as logged.
SELECT pr.trip_id, pr.model,
       CASE WHEN pr.has_features THEN {'passenger_count': pr.f_passenger_count, 'is_weekend': pr.f_is_weekend,
            'l1_distance': pr.f_l1_distance, 'avg_speed_by_hour': pr.f_avg_speed_by_hour,
            'hour_cos': pr.f_hour_cos, 'hour_sin': pr.f_hour_sin} END AS features,
       c.duration
FROM predictions pr JOIN completed c USING (trip_id)
