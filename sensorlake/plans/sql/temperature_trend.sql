WITH p AS (
  SELECT sensor_id,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS y,
         (epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00')) / 86400000000.0 AS x
  FROM bronze_readings
)
SELECT sensor_id, count(y) AS points,
       CASE WHEN count(DISTINCT CASE WHEN y IS NOT NULL THEN x END) >= 2 THEN regr_slope(y, x) END AS slope_per_day,
       CASE WHEN count(DISTINCT CASE WHEN y IS NOT NULL THEN x END) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM p
GROUP BY sensor_id
