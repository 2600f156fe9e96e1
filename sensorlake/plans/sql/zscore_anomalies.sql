WITH v AS (
  SELECT * FROM bronze_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), s AS (
  SELECT sensor_id, avg(temperature) AS mean, stddev_pop(temperature) AS stddev FROM v GROUP BY sensor_id
)
SELECT v.sensor_id, v.event_time, v.ingest_time, v.temperature, s.mean, s.stddev,
       (v.temperature - s.mean) / s.stddev AS zscore
FROM v JOIN s ON v.sensor_id = s.sensor_id
WHERE s.stddev > 0 AND abs(v.temperature - s.mean) > 3 * s.stddev
