WITH newest AS (SELECT max(event_time) AS t FROM bronze_readings),
last AS (SELECT sensor_id, max(event_time) AS last_event_time FROM bronze_readings GROUP BY sensor_id)
SELECT sensor_id, last_event_time,
       CAST(floor((epoch_us(newest.t) - epoch_us(last_event_time)) / 1000000.0) AS BIGINT) AS silent_seconds
FROM last, newest
WHERE epoch_us(newest.t) - epoch_us(last_event_time) > 21600000000
