SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS avg_humidity
FROM bronze_readings
GROUP BY sensor_id, time_bucket(INTERVAL 1 HOUR, event_time)
