-- Records, copies, rejections, acceptances, distinct trips and missing event values per topic.
SELECT 'pick-ups' AS topic,
       (SELECT count(*) FROM pick_up_events)::BIGINT AS records,
       ((SELECT count(*) FROM pick_up_events) - (SELECT count(*) FROM pu_rec))::BIGINT AS captured_twice,
       ((SELECT count(*) FROM pu_rec) - (SELECT count(*) FROM pick_ups))::BIGINT AS rejected,
       (SELECT count(*) FROM pick_ups)::BIGINT AS accepted,
       (SELECT count(DISTINCT trip_id) FROM pick_ups)::BIGINT AS distinct_trips,
       (SELECT count(*) FROM pick_ups WHERE pick_up_at IS NULL)::BIGINT AS missing_value
UNION ALL
SELECT 'drop-offs',
       (SELECT count(*) FROM drop_off_events)::BIGINT,
       ((SELECT count(*) FROM drop_off_events) - (SELECT count(*) FROM do_rec))::BIGINT,
       ((SELECT count(*) FROM do_rec) - (SELECT count(*) FROM drop_offs))::BIGINT,
       (SELECT count(*) FROM drop_offs)::BIGINT,
       (SELECT count(DISTINCT trip_id) FROM drop_offs)::BIGINT,
       (SELECT count(*) FROM drop_offs WHERE drop_off_at IS NULL)::BIGINT
UNION ALL
SELECT 'predictions',
       (SELECT count(*) FROM prediction_events)::BIGINT,
       ((SELECT count(*) FROM prediction_events) - (SELECT count(*) FROM pr_rec))::BIGINT,
       ((SELECT count(*) FROM pr_rec) - (SELECT count(*) FROM predictions))::BIGINT,
       (SELECT count(*) FROM predictions)::BIGINT,
       (SELECT count(DISTINCT trip_id) FROM predictions)::BIGINT,
       (SELECT count(*) FROM predictions WHERE prediction IS NULL)::BIGINT
