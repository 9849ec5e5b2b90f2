-- One sample per trip and model: earliest logged features, first-seen start, earliest timed end.
SELECT trip_id, model,
       CASE WHEN has_features THEN {'passenger_count': f_passenger_count, 'is_weekend': f_is_weekend,
            'l1_distance': f_l1_distance, 'avg_speed_by_hour': f_avg_speed_by_hour,
            'hour_cos': f_hour_cos, 'hour_sin': f_hour_sin} END AS features,
       prediction, predicted_at, pick_up_at, drop_off_at, duration
FROM samples
