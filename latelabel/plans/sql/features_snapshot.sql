-- Features of unscored first-seen trips, hour speed over unscored trips only, missing speed 0.
SELECT p.trip_id, p.passenger_count, isodow(p.pick_up_at) IN (6, 7) AS is_weekend,
       abs(p.pick_up_longitude - p.drop_off_longitude) + abs(p.pick_up_latitude - p.drop_off_latitude) AS l1_distance,
       coalesce(hs.speed, 0) AS avg_speed_by_hour,
       cos(2 * 3.1415 * hour(p.pick_up_at) / 24) AS hour_cos,
       sin(2 * 3.1415 * hour(p.pick_up_at) / 24) AS hour_sin
FROM (SELECT * FROM first_pick_ups f
      WHERE NOT EXISTS (SELECT 1 FROM predictions pr WHERE pr.trip_id = f.trip_id)) p
LEFT JOIN (
    SELECT hour(q.pick_up_at) AS h,
           avg(CASE WHEN (epoch_us(d.drop_off_at) - epoch_us(q.pick_up_at)) <> 0
                    THEN (abs(q.pick_up_longitude - q.drop_off_longitude) + abs(q.pick_up_latitude - q.drop_off_latitude))
                         / ((epoch_us(d.drop_off_at) - epoch_us(q.pick_up_at)) / 1000000.0) END) AS speed
    FROM drop_offs d
    LEFT JOIN (SELECT * FROM first_pick_ups f
               WHERE NOT EXISTS (SELECT 1 FROM predictions pr WHERE pr.trip_id = f.trip_id)) q USING (trip_id)
    GROUP BY hour(q.pick_up_at)
) hs ON hs.h = hour(p.pick_up_at)
