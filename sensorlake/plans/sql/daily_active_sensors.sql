SELECT day, count(DISTINCT sensor_id) AS sensors, count(*) AS rows
FROM bronze_readings
GROUP BY day
