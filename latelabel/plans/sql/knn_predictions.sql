-- Nearest-neighbour estimate of each labelled trip from the 1000 latest earlier samples, k = 5.
SELECT q.trip_id,
       CASE WHEN count(t.y) = 0 THEN 0.0 ELSE greatest(avg(t.y), 0.0) END AS prediction,
       count(t.y)::INTEGER AS neighbors
FROM (
    SELECT k.*, p.* EXCLUDE (r)
    FROM (SELECT r0.*, (SELECT count(*) FROM ranked e WHERE e.drop_off_at < r0.pick_up_at) AS e_count
          FROM ranked r0) k
    LEFT JOIN (
        SELECT r,
           count(x0) OVER w AS n0, avg(x0) OVER w AS m0, var_pop(x0) OVER w AS v0,
           count(x1) OVER w AS n1, avg(x1) OVER w AS m1, var_pop(x1) OVER w AS v1,
           count(x2) OVER w AS n2, avg(x2) OVER w AS m2, var_pop(x2) OVER w AS v2,
           count(x3) OVER w AS n3, avg(x3) OVER w AS m3, var_pop(x3) OVER w AS v3,
           count(x4) OVER w AS n4, avg(x4) OVER w AS m4, var_pop(x4) OVER w AS v4,
           count(x5) OVER w AS n5, avg(x5) OVER w AS m5, var_pop(x5) OVER w AS v5
        FROM ranked
        WINDOW w AS (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) p ON p.r = k.e_count
) q
LEFT JOIN (
    SELECT qid, y FROM (
        SELECT q.trip_id AS qid, c.y,
               row_number() OVER (PARTITION BY q.trip_id ORDER BY power(CASE WHEN q.v0 > 0 THEN coalesce((c.x0 - q.m0) / sqrt(q.v0), 0) - coalesce((q.x0 - q.m0) / sqrt(q.v0), 0) ELSE 0 END, 2) + power(CASE WHEN q.v1 > 0 THEN coalesce((c.x1 - q.m1) / sqrt(q.v1), 0) - coalesce((q.x1 - q.m1) / sqrt(q.v1), 0) ELSE 0 END, 2) + power(CASE WHEN q.v2 > 0 THEN coalesce((c.x2 - q.m2) / sqrt(q.v2), 0) - coalesce((q.x2 - q.m2) / sqrt(q.v2), 0) ELSE 0 END, 2) + power(CASE WHEN q.v3 > 0 THEN coalesce((c.x3 - q.m3) / sqrt(q.v3), 0) - coalesce((q.x3 - q.m3) / sqrt(q.v3), 0) ELSE 0 END, 2) + power(CASE WHEN q.v4 > 0 THEN coalesce((c.x4 - q.m4) / sqrt(q.v4), 0) - coalesce((q.x4 - q.m4) / sqrt(q.v4), 0) ELSE 0 END, 2) + power(CASE WHEN q.v5 > 0 THEN coalesce((c.x5 - q.m5) / sqrt(q.v5), 0) - coalesce((q.x5 - q.m5) / sqrt(q.v5), 0) ELSE 0 END, 2), c.trip_id) AS rk
        FROM (
            SELECT k.*, p.* EXCLUDE (r)
            FROM (SELECT r0.*, (SELECT count(*) FROM ranked e WHERE e.drop_off_at < r0.pick_up_at) AS e_count
                  FROM ranked r0) k
            LEFT JOIN (
                SELECT r,
                   count(x0) OVER w AS n0, avg(x0) OVER w AS m0, var_pop(x0) OVER w AS v0,
           count(x1) OVER w AS n1, avg(x1) OVER w AS m1, var_pop(x1) OVER w AS v1,
           count(x2) OVER w AS n2, avg(x2) OVER w AS m2, var_pop(x2) OVER w AS v2,
           count(x3) OVER w AS n3, avg(x3) OVER w AS m3, var_pop(x3) OVER w AS v3,
           count(x4) OVER w AS n4, avg(x4) OVER w AS m4, var_pop(x4) OVER w AS v4,
           count(x5) OVER w AS n5, avg(x5) OVER w AS m5, var_pop(x5) OVER w AS v5
                FROM ranked
                WINDOW w AS (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            ) p ON p.r = k.e_count
        ) q
        JOIN ranked c ON c.r > q.e_count - 1000 AND c.r <= q.e_count
    ) ranked_pairs
    WHERE rk <= 5
) t ON t.qid = q.trip_id
GROUP BY q.trip_id
