-- The earliest pick-up row of every trip by receipt time, then partition, then offset.
SELECT received_at, trip_id, pick_up_at, passenger_count, pick_up_longitude, pick_up_latitude,
       drop_off_longitude, drop_off_latitude, "partition", "offset"
FROM first_pick_ups
