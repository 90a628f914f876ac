-- Count of "cli" events per 60000 ms window, app and URL; window start as Asia/Shanghai wall clock and epoch ms.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM beacon_records),
obj AS (
  SELECT value->>'$.evt' AS evt, value->>'$.app' AS app, value->>'$.url' AS url, value->>'$.ts' AS ts
  FROM msgs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
typed AS (
  SELECT evt, app, url, CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts
  FROM obj),
counted AS (
  SELECT ts - ((ts % 60000) + 60000) % 60000 AS m, app, url
  FROM typed
  WHERE evt = 'cli' AND ts >= -62135596800000 AND ts < 253402300800000)
SELECT timezone('Asia/Shanghai', timezone('UTC', make_timestamp(m * 1000))) AS wStart,
       app, url, count(*) AS count, m AS ts
FROM counted GROUP BY m, app, url
