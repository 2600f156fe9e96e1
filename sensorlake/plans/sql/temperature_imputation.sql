WITH profile AS (
  SELECT sensor_id, hour(event_time AT TIME ZONE 'UTC') AS hod,
         avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mean
  FROM bronze_readings
  GROUP BY sensor_id, hour(event_time AT TIME ZONE 'UTC')
)
SELECT b.sensor_id, b.event_time, b.ingest_time,
       CASE WHEN b.temperature IS NULL OR isnan(b.temperature) THEN p.mean ELSE b.temperature END AS temperature,
       coalesce(b.temperature IS NULL OR isnan(b.temperature), true) AS imputed
FROM bronze_readings b
LEFT JOIN profile p ON b.sensor_id = p.sensor_id AND hour(b.event_time AT TIME ZONE 'UTC') = p.hod
