-- Hour of day of every pick-up row as cosine and sine, with 3.1415 for pi.
SELECT trip_id, "partition", "offset", hour(pick_up_at)::INTEGER AS pick_up_hour,
       cos(2 * 3.1415 * hour(pick_up_at) / 24) AS hour_cos,
       sin(2 * 3.1415 * hour(pick_up_at) / 24) AS hour_sin
FROM pick_ups
