-- Nine access-log columns per raw line; unmatched lines become placeholders at 1772323200000.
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
  FROM t)
SELECT kafka_partition, kafka_offset,
       CASE WHEN outcome = 'ok' THEN g.remote_addr ELSE '' END AS remote_addr,
       CASE WHEN outcome = 'ok' THEN g.remote_user ELSE '' END AS remote_user,
       CASE WHEN outcome = 'ok' THEN assumed ELSE 1772323200000 END AS time_local,
       CASE WHEN outcome = 'ok' THEN g.request ELSE '' END AS request,
       CASE WHEN outcome = 'ok' THEN g.status ELSE '' END AS status,
       CASE WHEN outcome = 'ok' THEN g.body_bytes_sent ELSE '' END AS body_bytes_sent,
       CASE WHEN outcome = 'ok' THEN g.http_referer ELSE '' END AS http_referer,
       CASE WHEN outcome = 'ok' THEN g.http_user_agent ELSE '' END AS http_user_agent,
       CASE WHEN outcome = 'ok' THEN g.http_x_forwarded_for ELSE '' END AS http_x_forwarded_for
FROM o WHERE outcome IN ('ok', 'unmatched')
