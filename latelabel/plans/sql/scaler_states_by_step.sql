-- Each model's feature statistics over its samples that ended before every hour boundary of its span.
SELECT st.model, lf.feature, st.step_end, count(lf.x)::BIGINT AS n, avg(lf.x) AS mean, var_pop(lf.x) AS variance
FROM (
    SELECT model, unnest(generate_series(date_trunc('hour', min(drop_off_at)) + INTERVAL 1 HOUR,
                                         date_trunc('hour', max(drop_off_at)) + INTERVAL 1 HOUR,
                                         INTERVAL 1 HOUR)) AS step_end
    FROM samples GROUP BY model
) st
JOIN (
    SELECT model, drop_off_at, 'passenger_count' AS feature, f_passenger_count::DOUBLE AS x FROM samples
    UNION ALL SELECT model, drop_off_at, 'is_weekend', f_is_weekend::INTEGER::DOUBLE FROM samples
    UNION ALL SELECT model, drop_off_at, 'l1_distance', f_l1_distance FROM samples
    UNION ALL SELECT model, drop_off_at, 'avg_speed_by_hour', f_avg_speed_by_hour FROM samples
    UNION ALL SELECT model, drop_off_at, 'hour_cos', f_hour_cos FROM samples
    UNION ALL SELECT model, drop_off_at, 'hour_sin', f_hour_sin FROM samples
) lf ON lf.model = st.model AND lf.drop_off_at < st.step_end
GROUP BY st.model, lf.feature, st.step_end
