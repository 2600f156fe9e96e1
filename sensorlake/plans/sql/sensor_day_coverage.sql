WITH slots AS (
  SELECT DISTINCT sensor_id, day, floor(epoch(event_time) / 300) AS slot FROM bronze_readings
)
SELECT sensor_id, day, count(*) AS slots, count(*) / 288.0 AS coverage
FROM slots
GROUP BY sensor_id, day
