WITH t AS (
  SELECT DISTINCT sensor_id, event_time FROM bronze_readings
), l AS (
  SELECT sensor_id, event_time, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS prev FROM t
)
SELECT sensor_id, prev AS gap_start, event_time AS gap_end,
       CAST(floor((epoch_us(event_time) - epoch_us(prev)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM l
WHERE epoch_us(event_time) - epoch_us(prev) > 1800000000
