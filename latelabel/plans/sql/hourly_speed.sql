-- Mean of per-trip speeds (degrees per second) by pick-up hour, the NULL hour included.
SELECT pick_up_hour::INTEGER AS pick_up_hour,
       avg(CASE WHEN duration <> 0 THEN l1_distance / duration END) AS avg_speed_by_hour
FROM completed
GROUP BY pick_up_hour
