WITH t AS (
  SELECT sensor_id, event_time,
         avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temperature
  FROM bronze_readings
  GROUP BY sensor_id, event_time
), l AS (
  SELECT sensor_id, event_time, temperature,
         lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS prev_event_time,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY event_time) AS prev_temperature
  FROM t
)
SELECT sensor_id, event_time, temperature, prev_event_time,
       temperature - prev_temperature AS delta_temperature,
       CAST(floor((epoch_us(event_time) - epoch_us(prev_event_time)) / 1000000.0) AS BIGINT) AS delta_seconds
FROM l
