-- Unbroken ranges of delivered offsets per topic partition.
WITH messages AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS n, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
  FROM (SELECT 'access_log_lines' AS topic, kafka_partition, kafka_offset, kafka_ts FROM access_log_lines
        UNION ALL SELECT 'beacon_records', kafka_partition, kafka_offset, kafka_ts FROM beacon_records
        UNION ALL SELECT 'parsed_log_records', kafka_partition, kafka_offset, kafka_ts FROM parsed_log_records)
  GROUP BY ALL),
runs AS (
  SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run FROM messages)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, count(*) AS messages,
       CAST(sum(n) - count(*) AS BIGINT) AS copies, min(first_ts) AS first_arrival, max(last_ts) AS last_arrival
FROM runs GROUP BY topic, kafka_partition, run
