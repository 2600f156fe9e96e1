WITH ranked AS (
  SELECT day, sensor_id, temperature, event_time, ingest_time,
         CAST(row_number() OVER (PARTITION BY day
              ORDER BY temperature DESC, sensor_id ASC, event_time ASC, ingest_time ASC) AS INTEGER) AS rank
  FROM bronze_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT day, rank, sensor_id, temperature, event_time, ingest_time FROM ranked WHERE rank <= 3
