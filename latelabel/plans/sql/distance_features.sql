-- L1 distance in degrees of every pick-up row.
SELECT trip_id, "partition", "offset",
       abs(pick_up_longitude - drop_off_longitude) + abs(pick_up_latitude - drop_off_latitude) AS l1_distance
FROM pick_ups
