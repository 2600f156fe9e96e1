SELECT sensor_id, count(*) AS rows_estimate
FROM bronze_readings
GROUP BY sensor_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_readings)
