-- Distinct uids per minute, app and URL among page views.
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
  FROM obj)
SELECT timezone('Asia/Shanghai', timezone('UTC', make_timestamp((ts // 60000) * 60000000))) AS wStart,
       app, url, count(DISTINCT nullif(uid, '')) AS visitors, (ts // 60000) * 60000 AS ts
FROM (SELECT app, url, uid, ts - ((ts % 60000) + 60000) % 60000 AS ts FROM events
      WHERE evt = 'pv' AND ts >= -62135596800000 AND ts < 253402300800000)
GROUP BY ALL
