WITH m AS (
  SELECT sensor_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute,
         avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS mean, count(*) AS readings
  FROM bronze_readings
  GROUP BY sensor_id, time_bucket(INTERVAL 1 MINUTE, event_time)
), spans AS (
  SELECT sensor_id, min(minute) AS lo, max(minute) AS hi FROM m GROUP BY sensor_id
), grid AS (
  SELECT sensor_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM spans
)
SELECT g.sensor_id, g.minute,
       last_value(m.mean IGNORE NULLS) OVER (PARTITION BY g.sensor_id ORDER BY g.minute
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature,
       m.mean IS NULL AS filled,
       coalesce(m.readings, 0) AS readings
FROM grid g LEFT JOIN m ON g.sensor_id = m.sensor_id AND g.minute = m.minute
