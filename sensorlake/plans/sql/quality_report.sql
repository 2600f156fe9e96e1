WITH pairs AS (
  SELECT day, count(*) AS n
  FROM (SELECT DISTINCT day, sensor_id, event_time FROM bronze_readings)
  GROUP BY day
)
SELECT b.day, count(*) AS rows,
       count(*) FILTER (WHERE b.temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE b.humidity IS NULL) AS null_humidity,
       count(*) - any_value(p.n) AS duplicate_rows
FROM bronze_readings b JOIN pairs p ON b.day = p.day
GROUP BY b.day
