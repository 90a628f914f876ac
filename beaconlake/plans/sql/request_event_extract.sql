-- The six beacon fields of the request of each parsed-log record.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM parsed_log_records),
obj AS (
  SELECT kafka_partition, kafka_offset, value,
         CASE WHEN json_type(value, '$.time_local') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.time_local' AS BIGINT)
              WHEN json_type(value, '$.time_local') = 'VARCHAR' AND regexp_full_match(value->>'$.time_local', '-?[0-9]+')
              THEN TRY_CAST(value->>'$.time_local' AS BIGINT) END AS time_local,
         value->>'$.time_local' AS time_local_text
  FROM msgs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
rec AS (
  SELECT kafka_partition, kafka_offset,
         value->>'$.remote_addr' AS remote_addr, value->>'$.remote_user' AS remote_user, time_local,
         value->>'$.request' AS request, value->>'$.status' AS status, value->>'$.body_bytes_sent' AS body_bytes_sent,
         value->>'$.http_referer' AS http_referer, value->>'$.http_user_agent' AS http_user_agent,
         value->>'$.http_x_forwarded_for' AS http_x_forwarded_for,
         time_local_text IS NULL OR time_local IS NOT NULL AS usable
  FROM obj),
q AS (
  SELECT *, regexp_extract(request, '\S+ /\S+\?(\S+)', 1) AS q FROM rec),
d AS (
  SELECT *,
         regexp_matches(q, '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)') AS bad,
         CASE WHEN q <> '' AND NOT regexp_matches(q, '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)')
              THEN string_split(url_decode(replace(q, '+', ' ')), '&') END AS parts
  FROM q WHERE request IS NOT NULL),
e AS (
  SELECT *,
         CASE WHEN q = '' THEN '' ELSE split_part(list_filter(parts, lambda p: split_part(p, '=', 1) = 'evt')[-1], '=', 2) END AS evt,
         CASE WHEN q = '' THEN '' ELSE split_part(list_filter(parts, lambda p: split_part(p, '=', 1) = 'app')[-1], '=', 2) END AS app,
         CASE WHEN q = '' THEN '' ELSE split_part(list_filter(parts, lambda p: split_part(p, '=', 1) = 'uid')[-1], '=', 2) END AS uid,
         CASE WHEN q = '' THEN '' ELSE split_part(list_filter(parts, lambda p: split_part(p, '=', 1) = 'ts')[-1], '=', 2) END AS ts,
         CASE WHEN q = '' THEN '' ELSE split_part(list_filter(parts, lambda p: split_part(p, '=', 1) = 'url')[-1], '=', 2) END AS url,
         CASE WHEN q = '' THEN '' ELSE split_part(list_filter(parts, lambda p: split_part(p, '=', 1) = 'action')[-1], '=', 2) END AS action
  FROM d WHERE NOT bad)
SELECT kafka_partition, kafka_offset, request, evt, app, uid, ts, url, action FROM e
