-- Visitors per app, first day and days since.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM beacon_records),
obj AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         value->>'$.evt' AS evt, value->>'$.app' AS app, value->>'$.uid' AS uid,
         value->>'$.ts' AS ts, value->>'$.url' AS url, value->>'$.action' AS action
  FROM msgs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
events AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, evt, app, uid,
         CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts,
         url, action
  FROM obj),
dated AS (
  SELECT *, CAST(timezone('Asia/Shanghai', timezone('UTC', make_timestamp(ts * 1000))) AS DATE) AS day
  FROM events WHERE ts >= -62135596800000 AND ts < 253402300800000),
days AS (SELECT DISTINCT app, uid, day FROM dated WHERE uid <> ''),
firsts AS (SELECT *, min(day) OVER (PARTITION BY app, uid) AS first_day FROM days),
cohorts AS (SELECT app, first_day, count(DISTINCT uid) AS new_visitors FROM firsts GROUP BY app, first_day)
SELECT f.app, f.first_day, CAST(f.day - f.first_day AS INTEGER) AS day_number,
       count(*) AS visitors, any_value(new_visitors) AS new_visitors
FROM firsts f JOIN cohorts c ON f.app IS NOT DISTINCT FROM c.app AND f.first_day = c.first_day
GROUP BY f.app, f.first_day, day_number
