SELECT sensor_id, temperature, humidity, event_time, min(ingest_time) AS ingest_time, min(day) AS day
FROM bronze_readings
GROUP BY sensor_id, event_time, temperature, humidity
