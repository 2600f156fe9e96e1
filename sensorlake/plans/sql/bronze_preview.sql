SELECT CAST(row_number() OVER (ORDER BY event_time, sensor_id, temperature NULLS FIRST,
                                humidity NULLS FIRST, ingest_time) AS INTEGER) AS position,
       sensor_id, temperature, humidity, event_time, ingest_time, day
FROM bronze_readings
ORDER BY position
LIMIT 20
