-- Every rejected record of the three topics, once per (topic, partition, offset), with its first reason.
SELECT * FROM (
    SELECT 'pick-ups' AS topic, "partition", "offset", timezone('UTC', "timestamp") AS received_at, key, value,
           CASE WHEN key IS NULL THEN 'null_key' WHEN key_text IS NULL THEN 'key_not_utf8'
                WHEN v IS NULL THEN 'value_not_utf8' WHEN NOT ok THEN 'value_not_json' END AS reason
    FROM pu_rec
    UNION ALL
    SELECT 'drop-offs', "partition", "offset", timezone('UTC', "timestamp"), key, value,
           CASE WHEN key IS NULL THEN 'null_key' WHEN key_text IS NULL THEN 'key_not_utf8'
                WHEN v IS NULL THEN 'value_not_utf8' WHEN NOT ok THEN 'value_not_json' END
    FROM do_rec
    UNION ALL
    SELECT 'predictions', "partition", "offset", timezone('UTC', "timestamp"), key, value,
           CASE WHEN key IS NULL THEN 'null_key' WHEN key_text IS NULL THEN 'key_not_utf8'
                WHEN v IS NULL THEN 'value_not_utf8' WHEN NOT ok THEN 'value_not_json'
                WHEN NOT regexp_full_match(key_text, '[^#]+#[^#]+') THEN 'key_format' END
    FROM pr_rec
) r
WHERE reason IS NOT NULL
