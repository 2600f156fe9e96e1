SELECT day,
       count(temperature) FILTER (WHERE NOT isnan(temperature)) AS "values",
       median(temperature) FILTER (WHERE NOT isnan(temperature)) AS median_temperature
FROM bronze_readings
GROUP BY day
