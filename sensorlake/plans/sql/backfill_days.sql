SELECT sensor_id, temperature, humidity, event_time, ingest_time, day
FROM bronze_readings
WHERE day BETWEEN DATE '2025-03-10' AND DATE '2025-03-12'
