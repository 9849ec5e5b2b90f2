-- Typed rows of the three topic captures: copies of one (partition, offset)
-- counted once; records with a NULL key, bytes that are not UTF-8, a value that
-- is not one JSON object (NaN/Infinity tokens included) or, for predictions, a
-- key that is not trip#model are left out.
pu_rec AS (
    SELECT *, CASE WHEN ok THEN v END AS vj FROM (
        SELECT *, coalesce(try(json_valid(v) AND json_type(v::JSON) = 'OBJECT'), false)
                  AND NOT regexp_matches(v, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]}]') AS ok
        FROM (SELECT DISTINCT key, value, "partition", "offset", "timestamp",
                     try(decode(key)) AS key_text, try(decode(value)) AS v
              FROM pick_up_events))
),
do_rec AS (
    SELECT *, CASE WHEN ok THEN v END AS vj FROM (
        SELECT *, coalesce(try(json_valid(v) AND json_type(v::JSON) = 'OBJECT'), false)
                  AND NOT regexp_matches(v, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]}]') AS ok
        FROM (SELECT DISTINCT key, value, "partition", "offset", "timestamp",
                     try(decode(key)) AS key_text, try(decode(value)) AS v
              FROM drop_off_events))
),
pr_rec AS (
    SELECT *, CASE WHEN ok THEN v END AS vj FROM (
        SELECT *, coalesce(try(json_valid(v) AND json_type(v::JSON) = 'OBJECT'), false)
                  AND NOT regexp_matches(v, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]}]') AS ok
        FROM (SELECT DISTINCT key, value, "partition", "offset", "timestamp",
                     try(decode(key)) AS key_text, try(decode(value)) AS v
              FROM prediction_events))
),
pick_ups AS (
    SELECT timezone('UTC', "timestamp") AS received_at, key_text AS trip_id,
           CASE WHEN regexp_full_match(json_extract_string(vj, '$.pickup_datetime'),
                                       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                THEN try_cast(json_extract_string(vj, '$.pickup_datetime') AS TIMESTAMP) END AS pick_up_at,
           try_cast(json_extract_string(vj, '$.passenger_count') AS INTEGER) AS passenger_count,
           try_cast(json_extract_string(vj, '$.pickup_longitude') AS DOUBLE) AS pick_up_longitude,
           try_cast(json_extract_string(vj, '$.pickup_latitude') AS DOUBLE) AS pick_up_latitude,
           try_cast(json_extract_string(vj, '$.dropoff_longitude') AS DOUBLE) AS drop_off_longitude,
           try_cast(json_extract_string(vj, '$.dropoff_latitude') AS DOUBLE) AS drop_off_latitude,
           "partition", "offset"
    FROM pu_rec
    WHERE key IS NOT NULL AND key_text IS NOT NULL AND v IS NOT NULL
      AND ok
),
drop_offs AS (
    SELECT timezone('UTC', "timestamp") AS received_at, key_text AS trip_id,
           CASE WHEN regexp_full_match(json_extract_string(vj, '$.drop_off_datetime'),
                                       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                THEN try_cast(json_extract_string(vj, '$.drop_off_datetime') AS TIMESTAMP) END AS drop_off_at,
           "partition", "offset"
    FROM do_rec
    WHERE key IS NOT NULL AND key_text IS NOT NULL AND v IS NOT NULL
      AND ok
),
predictions AS (
    SELECT timezone('UTC', "timestamp") AS received_at,
           split_part(key_text, '#', 1) AS trip_id, split_part(key_text, '#', 2) AS model,
           coalesce(try(json_type(json_extract(vj, '$.features')) = 'OBJECT'), false) AS has_features,
           try_cast(json_extract_string(vj, '$.features.passenger_count') AS INTEGER) AS f_passenger_count,
           try_cast(json_extract_string(vj, '$.features.is_weekend') AS BOOLEAN) AS f_is_weekend,
           try_cast(json_extract_string(vj, '$.features.l1_distance') AS DOUBLE) AS f_l1_distance,
           try_cast(json_extract_string(vj, '$.features.avg_speed_by_hour') AS DOUBLE) AS f_avg_speed_by_hour,
           try_cast(json_extract_string(vj, '$.features.hour_cos') AS DOUBLE) AS f_hour_cos,
           try_cast(json_extract_string(vj, '$.features.hour_sin') AS DOUBLE) AS f_hour_sin,
           try_cast(json_extract_string(vj, '$.prediction') AS DOUBLE) AS prediction,
           "partition", "offset"
    FROM pr_rec
    WHERE key IS NOT NULL AND key_text IS NOT NULL AND v IS NOT NULL
      AND ok
      AND regexp_full_match(key_text, '[^#]+#[^#]+')
),
completed AS (
    SELECT d.trip_id, d.received_at, d.drop_off_at, p.pick_up_at,
           hour(p.pick_up_at) AS pick_up_hour,
           abs(p.pick_up_longitude - p.drop_off_longitude)
             + abs(p.pick_up_latitude - p.drop_off_latitude) AS l1_distance,
           (epoch_us(d.drop_off_at) - epoch_us(p.pick_up_at)) / 1000000.0 AS duration
    FROM drop_offs d LEFT JOIN pick_ups p USING (trip_id)
),
first_pick_ups AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at, "partition", "offset") AS rn
        FROM pick_ups) WHERE rn = 1
),
first_drop_offs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at, "partition", "offset") AS rn
        FROM drop_offs WHERE drop_off_at IS NOT NULL) WHERE rn = 1
),
first_predictions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id, model ORDER BY received_at, "partition", "offset") AS rn
        FROM predictions) WHERE rn = 1
),
samples AS (
    SELECT pr.trip_id, pr.model, pr.has_features,
           pr.f_passenger_count, pr.f_is_weekend, pr.f_l1_distance, pr.f_avg_speed_by_hour,
           pr.f_hour_cos, pr.f_hour_sin,
           pr.prediction, pr.received_at AS predicted_at, d.received_at AS drop_off_received_at,
           p.pick_up_at, d.drop_off_at,
           (epoch_us(d.drop_off_at) - epoch_us(p.pick_up_at)) / 1000000.0 AS duration
    FROM first_predictions pr
    JOIN first_pick_ups p USING (trip_id)
    JOIN first_drop_offs d USING (trip_id)
    WHERE (epoch_us(d.drop_off_at) - epoch_us(p.pick_up_at)) / 1000000.0 IS NOT NULL
),
ranked AS (
    SELECT trip_id, f_passenger_count::DOUBLE AS x0, f_is_weekend::INTEGER::DOUBLE AS x1,
           f_l1_distance AS x2, f_avg_speed_by_hour AS x3, f_hour_cos AS x4, f_hour_sin AS x5,
           duration AS y, pick_up_at, drop_off_at,
           row_number() OVER (ORDER BY drop_off_at, trip_id) AS r
    FROM samples
    WHERE model = 'nearest-neighbors'
)
