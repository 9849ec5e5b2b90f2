-- Each registered model with its family and the scaler statistics of its own samples.
SELECT m.model, m.family, st.feature, st.n, st.mean, st.variance
FROM model_specs m
LEFT JOIN (
    SELECT model, feature, count(x)::BIGINT AS n, avg(x) AS mean, var_pop(x) AS variance
    FROM (
        SELECT model, 'passenger_count' AS feature, f_passenger_count::DOUBLE AS x FROM samples
        UNION ALL SELECT model, 'is_weekend', f_is_weekend::INTEGER::DOUBLE FROM samples
        UNION ALL SELECT model, 'l1_distance', f_l1_distance FROM samples
        UNION ALL SELECT model, 'avg_speed_by_hour', f_avg_speed_by_hour FROM samples
        UNION ALL SELECT model, 'hour_cos', f_hour_cos FROM samples
        UNION ALL SELECT model, 'hour_sin', f_hour_sin FROM samples
    ) long
    GROUP BY model, feature
) st USING (model)
