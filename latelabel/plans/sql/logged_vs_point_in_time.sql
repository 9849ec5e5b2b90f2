-- Logged features of each training sample against the trip's point-in-time features, per model and feature.
SELECT model, feature, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE (a IS NULL) <> (b IS NULL)
                        OR (a IS NOT NULL AND b IS NOT NULL AND abs(a - b) > 1e-9 * greatest(1, abs(b))))::BIGINT AS differing,
       avg(abs(a - b)) AS mean_abs_diff
FROM (
    SELECT s.model, x.feature, x.a, x.b
    FROM samples s
    JOIN (SELECT f.trip_id, f.pick_up_at, f.passenger_count, isodow(f.pick_up_at) IN (6, 7) AS is_weekend,
       abs(f.pick_up_longitude - f.drop_off_longitude) + abs(f.pick_up_latitude - f.drop_off_latitude) AS l1_distance,
       coalesce((SELECT avg(h.speed) FROM (
                    SELECT hour(p.pick_up_at) AS pick_up_hour, d.drop_off_at,
                           (abs(p.pick_up_longitude - p.drop_off_longitude) + abs(p.pick_up_latitude - p.drop_off_latitude))
                           / ((epoch_us(d.drop_off_at) - epoch_us(p.pick_up_at)) / 1000000.0) AS speed
                    FROM drop_offs d JOIN first_pick_ups p USING (trip_id)
                    WHERE abs(p.pick_up_longitude - p.drop_off_longitude) + abs(p.pick_up_latitude - p.drop_off_latitude) IS NOT NULL
                      AND epoch_us(d.drop_off_at) - epoch_us(p.pick_up_at) <> 0) h
                 WHERE h.pick_up_hour = hour(f.pick_up_at) AND h.drop_off_at < f.pick_up_at), 0) AS avg_speed_by_hour,
       cos(2 * 3.1415 * hour(f.pick_up_at) / 24) AS hour_cos,
       sin(2 * 3.1415 * hour(f.pick_up_at) / 24) AS hour_sin
FROM first_pick_ups f) p USING (trip_id),
    LATERAL (VALUES
        ('passenger_count', CASE WHEN s.has_features THEN s.f_passenger_count::DOUBLE END, p.passenger_count::DOUBLE),
        ('is_weekend', CASE WHEN s.has_features THEN s.f_is_weekend::INTEGER::DOUBLE END, p.is_weekend::INTEGER::DOUBLE),
        ('l1_distance', CASE WHEN s.has_features THEN s.f_l1_distance END, p.l1_distance),
        ('avg_speed_by_hour', CASE WHEN s.has_features THEN s.f_avg_speed_by_hour END, p.avg_speed_by_hour),
        ('hour_cos', CASE WHEN s.has_features THEN s.f_hour_cos END, p.hour_cos),
        ('hour_sin', CASE WHEN s.has_features THEN s.f_hour_sin END, p.hour_sin)
    ) AS x(feature, a, b)
) pairs
GROUP BY model, feature
