-- Steps from one page straight to another within a visit.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, CASE WHEN json_valid(value) THEN value END AS value FROM beacon_records),
obj AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         value->>'$.evt' AS evt, value->>'$.app' AS app, value->>'$.uid' AS uid,
         value->>'$.ts' AS ts, value->>'$.url' AS url, value->>'$.action' AS action
  FROM msgs WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'),
events AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, evt, app, uid,
         CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts,
         url, action
  FROM obj),
dated AS (
  SELECT *, CAST(timezone('Asia/Shanghai', timezone('UTC', make_timestamp(ts * 1000))) AS DATE) AS day
  FROM events WHERE ts >= -62135596800000 AND ts < 253402300800000),
times AS (SELECT DISTINCT app, uid, ts FROM dated WHERE uid <> ''),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY app, uid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM times),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY app, uid ORDER BY ts) AS visit FROM marked),
v AS (
  SELECT d.*, n.visit FROM dated d JOIN numbered n
  ON d.app IS NOT DISTINCT FROM n.app AND d.uid = n.uid AND d.ts = n.ts),
steps AS (
  SELECT app, uid, visit, url AS to_url, lag(url) OVER (PARTITION BY app, uid, visit ORDER BY ts, url) AS from_url
  FROM v WHERE evt = 'pv' AND url IS NOT NULL)
SELECT app, from_url, to_url, count(*) AS transitions, count(DISTINCT (uid, visit)) AS sessions
FROM steps WHERE from_url <> to_url GROUP BY app, from_url, to_url
