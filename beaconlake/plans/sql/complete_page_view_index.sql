-- Page views per minute, app and URL; no client time counts as later than its arrival.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, CASE WHEN json_valid(value) THEN value END AS value FROM beacon_records),
obj AS (
  SELECT kafka_ts, value->>'$.evt' AS evt, value->>'$.app' AS app, value->>'$.url' AS url, value->>'$.ts' AS ts
  FROM msgs WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'),
typed AS (
  SELECT kafka_ts, evt, app, url, CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts
  FROM obj),
guarded AS (
  SELECT evt, app, url, CASE WHEN ts >= -62135596800000 THEN least(ts, epoch_ms(kafka_ts)) END AS ts FROM typed
  WHERE ts < 253402300800000),
counted AS (
  SELECT ts - ((ts % 60000) + 60000) % 60000 AS m, app, url
  FROM guarded
  WHERE evt = 'pv' AND ts IS NOT NULL)
SELECT 'evt-1m-pv-' || strftime(timezone('Asia/Shanghai', timezone('UTC', make_timestamp(m * 1000))), '%Y-%m-%d') AS index_name,
       timezone('Asia/Shanghai', timezone('UTC', make_timestamp(m * 1000))) AS wStart,
       app, url, count(*) AS count, m AS ts
FROM counted GROUP BY m, app, url
