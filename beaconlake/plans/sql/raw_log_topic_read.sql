-- Each raw log message once, verbatim.
SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, log FROM access_log_lines
