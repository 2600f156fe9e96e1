SELECT ingest_time, count(*) AS rows, count(DISTINCT sensor_id) AS sensors,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM bronze_readings
GROUP BY ingest_time
