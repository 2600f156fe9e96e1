WITH f AS (
  SELECT *,
         temperature IS NOT NULL AND (isnan(temperature) OR temperature < -40 OR temperature > 85) AS bad_t,
         humidity IS NOT NULL AND (isnan(humidity) OR humidity < 0 OR humidity > 100) AS bad_h
  FROM bronze_readings
)
SELECT sensor_id, temperature, humidity, event_time, ingest_time, day,
       CASE WHEN bad_t AND bad_h THEN 'both' WHEN bad_t THEN 'temperature' ELSE 'humidity' END AS reason
FROM f
WHERE bad_t OR bad_h
