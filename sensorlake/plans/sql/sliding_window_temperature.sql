WITH w AS (
  SELECT sensor_id, temperature,
         time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE AS window_start
  FROM bronze_readings, (VALUES (0), (1), (2)) AS shifts(k)
)
SELECT sensor_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS rows,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature
FROM w
GROUP BY sensor_id, window_start
