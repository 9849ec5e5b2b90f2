-- Passenger count and weekend flag (ISO weekday 6 or 7) of every pick-up row.
SELECT trip_id, "partition", "offset", passenger_count, isodow(pick_up_at) IN (6, 7) AS is_weekend
FROM pick_ups
