-- Every drop-off row with every pick-up row of its trip, duration in seconds.
SELECT trip_id, received_at, drop_off_at, pick_up_at, pick_up_hour::INTEGER AS pick_up_hour,
       l1_distance, duration
FROM completed
