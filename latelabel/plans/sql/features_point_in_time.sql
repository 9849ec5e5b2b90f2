-- Features of every first-seen trip, hour speed over same-hour trips that ended strictly before it began.
SELECT f.trip_id, f.pick_up_at, f.passenger_count, isodow(f.pick_up_at) IN (6, 7) AS is_weekend,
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
FROM first_pick_ups f
