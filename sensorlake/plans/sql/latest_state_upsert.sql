WITH ranked AS (
  SELECT sensor_id, event_time, ingest_time, temperature, humidity,
         row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, ingest_time DESC,
                            temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS r
  FROM bronze_readings
)
SELECT sensor_id, event_time, ingest_time, temperature, humidity FROM ranked WHERE r = 1
