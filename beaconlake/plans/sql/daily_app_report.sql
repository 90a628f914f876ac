-- Page views, clicks, visitors and started visits per day and app.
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
times AS (SELECT DISTINCT app, uid, ts, day FROM dated WHERE uid <> ''),
starts AS (
  SELECT app, day FROM times
  QUALIFY coalesce(ts - lag(ts) OVER (PARTITION BY app, uid ORDER BY ts) > 1800000, true)),
usage AS (
  SELECT day, app, count(*) FILTER (evt = 'pv') AS page_views, count(*) FILTER (evt = 'cli') AS clicks,
         count(DISTINCT nullif(uid, '')) AS visitors
  FROM dated GROUP BY day, app),
visits AS (SELECT day, app, count(*) AS sessions FROM starts GROUP BY day, app)
SELECT u.day, u.app, page_views, clicks, visitors, coalesce(sessions, 0) AS sessions
FROM usage u LEFT JOIN visits v ON u.day = v.day AND u.app IS NOT DISTINCT FROM v.app
