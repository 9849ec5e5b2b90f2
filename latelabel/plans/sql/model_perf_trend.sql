-- Cumulative MAE of each model at the end of every hour of drop-offs with errors, and its change.
SELECT model, step_start, n_to_date, mae_to_date,
       mae_to_date - lag(mae_to_date) OVER (PARTITION BY model ORDER BY step_start) AS mae_change
FROM (
    SELECT model, step_start,
           sum(n) OVER (PARTITION BY model ORDER BY step_start)::BIGINT AS n_to_date,
           sum(s) OVER (PARTITION BY model ORDER BY step_start) / sum(n) OVER (PARTITION BY model ORDER BY step_start) AS mae_to_date
    FROM (
        SELECT pr.model, date_trunc('hour', c.drop_off_at) AS step_start,
               count(*) AS n, sum(abs(pr.prediction - c.duration)) AS s
        FROM predictions pr JOIN completed c USING (trip_id)
        WHERE abs(pr.prediction - c.duration) IS NOT NULL
        GROUP BY pr.model, date_trunc('hour', c.drop_off_at)
    ) per_step
) running
