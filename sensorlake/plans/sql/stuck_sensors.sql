WITH t AS (
  SELECT sensor_id, event_time,
         CASE WHEN count(*) = count(temperature) FILTER (WHERE NOT isnan(temperature))
                   AND min(temperature) = max(temperature) THEN min(temperature) END AS single
  FROM bronze_readings
  GROUP BY sensor_id, event_time
), l AS (
  SELECT *, lag(single) OVER (PARTITION BY sensor_id ORDER BY event_time) AS prev FROM t
), r AS (
  SELECT *, sum(CASE WHEN single IS NULL OR prev IS NULL OR single <> prev THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS run
  FROM l
)
SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings,
       min(single) AS temperature
FROM r
WHERE single IS NOT NULL
GROUP BY sensor_id, run
HAVING count(*) >= 10
