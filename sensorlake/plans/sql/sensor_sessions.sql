WITH t AS (
  SELECT sensor_id, event_time, count(*) AS n FROM bronze_readings GROUP BY sensor_id, event_time
), l AS (
  SELECT *, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS prev FROM t
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM l
)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) AS session_end, sum(n) AS readings
FROM s
GROUP BY sensor_id, session
