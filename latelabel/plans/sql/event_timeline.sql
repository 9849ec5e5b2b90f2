-- Pick-ups and drop-offs numbered in event-time order, pick-ups first on ties, then by trip id.
SELECT row_number() OVER (ORDER BY event_at, k, trip_id) AS seq, event_at, kind, trip_id
FROM (
    SELECT pick_up_at AS event_at, 'pick_up' AS kind, 0 AS k, trip_id FROM pick_ups
    UNION ALL
    SELECT drop_off_at, 'drop_off', 1, trip_id FROM drop_offs
) ev
WHERE event_at IS NOT NULL AND event_at >= (SELECT min(pick_up_at) FROM pick_ups)
