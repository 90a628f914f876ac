-- What became of each day's raw log messages.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, log FROM access_log_lines),
m AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, log,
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
q AS (
  SELECT *, CASE WHEN outcome = 'ok' THEN regexp_extract(g.request, '\S+ /\S+\?(\S+)', 1) END AS q FROM o)
SELECT CAST(timezone('Asia/Shanghai', kafka_ts::TIMESTAMPTZ) AS DATE) AS day,
       CASE WHEN outcome <> 'ok' THEN outcome
            WHEN regexp_matches(q, '%([^0-9A-Fa-f]|[0-9A-Fa-f]([^0-9A-Fa-f]|$)|$)') THEN 'bad_escape'
            WHEN q = '' THEN 'no_query' ELSE 'event' END AS outcome,
       count(*) AS messages
FROM q GROUP BY ALL
