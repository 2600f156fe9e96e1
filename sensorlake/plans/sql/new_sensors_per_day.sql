WITH firsts AS (
  SELECT sensor_id, arg_min(day, event_time) AS day FROM bronze_readings GROUP BY sensor_id
), new AS (
  SELECT day, count(*) AS new_sensors FROM firsts GROUP BY day
), active AS (
  SELECT day, count(DISTINCT sensor_id) AS active_sensors FROM bronze_readings GROUP BY day
)
SELECT a.day, coalesce(n.new_sensors, 0) AS new_sensors, a.active_sensors
FROM active a LEFT JOIN new n ON a.day = n.day
