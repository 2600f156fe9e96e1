WITH d AS (
  SELECT day, CAST(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay
  FROM bronze_readings
)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE delay > 3600) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows,
       max(delay) AS max_delay_seconds
FROM d
GROUP BY day
