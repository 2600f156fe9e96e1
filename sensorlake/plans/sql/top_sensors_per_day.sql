WITH counts AS (
  SELECT day, sensor_id, count(*) AS rows FROM bronze_readings GROUP BY day, sensor_id
), ranked AS (
  SELECT day, sensor_id, rows,
         CAST(row_number() OVER (PARTITION BY day ORDER BY rows DESC, sensor_id ASC) AS INTEGER) AS rank
  FROM counts
)
SELECT day, rank, sensor_id, rows FROM ranked WHERE rank <= 5
