SELECT CASE GROUPING(day, sensor_id) WHEN 0 THEN 'sensor' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, sensor_id, count(*) AS rows,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature
FROM bronze_readings
GROUP BY ROLLUP (day, sensor_id)
