-- Requests, errors, bytes and clients per hour, method and path.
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
r AS (
  SELECT date_trunc('hour', timezone('Asia/Shanghai', timezone('UTC', make_timestamp(assumed * 1000)))) AS hour,
         regexp_extract(g.request, '^(\S+)\s', 1) AS method,
         split_part(regexp_extract(g.request, '\s(\S+)$', 1), '?', 1) AS path,
         TRY_CAST(g.status AS BIGINT) AS status, TRY_CAST(g.body_bytes_sent AS BIGINT) AS bytes, g.remote_addr AS client
  FROM o WHERE outcome = 'ok')
SELECT hour, method, path, count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       CAST(coalesce(sum(bytes), 0) AS DECIMAL(38, 0)) AS bytes, count(DISTINCT client) AS clients
FROM r GROUP BY hour, method, path
