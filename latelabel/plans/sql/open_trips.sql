-- First-seen pick-ups without any drop-off row that carries a time.
SELECT trip_id, received_at, pick_up_at
FROM first_pick_ups f
WHERE NOT EXISTS (SELECT 1 FROM drop_offs d WHERE d.trip_id = f.trip_id AND d.drop_off_at IS NOT NULL)
