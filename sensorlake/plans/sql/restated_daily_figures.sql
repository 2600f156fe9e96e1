WITH r AS (
  SELECT day, sensor_id, CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
         epoch_us(ingest_time) < epoch_us(CAST(day + 1 AS TIMESTAMP)) AS published
  FROM bronze_readings
)
SELECT day, sensor_id, count(*) FILTER (WHERE published) AS published_rows, count(*) AS current_rows,
       avg(t) FILTER (WHERE published) AS published_avg_temperature, avg(t) AS current_avg_temperature
FROM r
GROUP BY day, sensor_id
HAVING count(*) FILTER (WHERE NOT published) > 0
