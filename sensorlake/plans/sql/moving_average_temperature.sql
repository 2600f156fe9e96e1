SELECT sensor_id, event_time, ingest_time, temperature,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER (
         PARTITION BY sensor_id ORDER BY event_time
         RANGE BETWEEN INTERVAL 900 SECONDS PRECEDING AND CURRENT ROW) AS moving_avg
FROM bronze_readings
