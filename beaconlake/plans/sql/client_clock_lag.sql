-- Exact percentiles per app of server time minus client time.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, log FROM access_log_lines),
m AS (
  SELECT kafka_partition, kafka_offset, log,
         regexp_matches(log, '(\S+) - (\S+) \[(\S+\s\S+)\] "(\S+\s\S+)\s\S+" (\d+) (\d+) "(\S+)" "([^"]*)" "(\S+)"') AS matched,
         regexp_extract(log, '(\S+) - (\S+) \[(\S+\s\S+)\] "(\S+\s\S+)\s\S+" (\d+) (\d+) "(\S+)" "([^"]*)" "(\S+)"',
                        ['remote_addr', 'remote_user', 'time_text', 'request', 'status', 'body_bytes_sent',
                         'http_referer', 'http_user_agent', 'http_x_forwarded_for']) AS g
  FROM msgs),
t AS (
  SELECT *,
         CASE WHEN matched AND regexp_full_match(g.time_text,
                 '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN epoch_ms(try_strptime(g.time_text, '%d/%b/%Y:%H:%M:%S %z')) END AS honoured,
         CASE WHEN matched THEN epoch_ms(try_strptime(substr(g.time_text, 1, 20), '%d/%b/%Y:%H:%M:%S')) - 28800000 END AS assumed
  FROM m),
o AS (
  SELECT *, CASE WHEN log IS NULL THEN 'null_line' WHEN NOT matched THEN 'unmatched'
                 WHEN honoured IS NULL THEN 'bad_time' ELSE 'ok' END AS outcome
  FROM t),
lines AS (
  SELECT honoured, g.request AS request FROM o WHERE outcome = 'ok'),
q AS (
  SELECT *, regexp_extract(request, '\S+ /\S+\?(\S+)', 1) AS q FROM lines),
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
  FROM d WHERE NOT bad),
typed AS (
  SELECT app, honoured, CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts FROM e),
lags AS (SELECT app, honoured - ts AS lag FROM typed WHERE ts >= -62135596800000 AND ts < 253402300800000)
SELECT app, count(*) AS events, quantile_disc(lag, 0.5) AS lag_p50, quantile_disc(lag, 0.95) AS lag_p95,
       quantile_disc(lag, 0.99) AS lag_p99, count(*) FILTER (lag > 5000) AS beyond_delay
FROM lags GROUP BY app
