SELECT sensor_id, count(*) AS rows,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
       min(humidity) FILTER (WHERE NOT isnan(humidity)) AS min_humidity,
       max(humidity) FILTER (WHERE NOT isnan(humidity)) AS max_humidity,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS avg_humidity
FROM bronze_readings
GROUP BY sensor_id
