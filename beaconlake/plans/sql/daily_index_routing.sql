-- Daily index of each event document: collect-evt- and its Asia/Shanghai day.
WITH msgs AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM beacon_records),
obj AS (
  SELECT kafka_partition, kafka_offset, value->>'$.ts' AS ts
  FROM msgs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
typed AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN regexp_full_match(ts, '-?[0-9]+') THEN TRY_CAST(ts AS BIGINT) END AS ts
  FROM obj WHERE ts IS NOT NULL AND ts <> ''),
docs AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN ts >= -62135596800000 AND ts < 253402300800000
              THEN timezone('Asia/Shanghai', timezone('UTC', make_timestamp((ts - ts % 1000) * 1000))) END AS log_ts
  FROM typed WHERE ts IS NOT NULL)
SELECT 'collect-evt-' || strftime(log_ts, '%Y-%m-%d') AS index_name, kafka_partition, kafka_offset, log_ts
FROM docs
