WITH kept AS (
  SELECT CASE WHEN json_type(j, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(j, '$.sensor_id')
              ELSE json_extract(j, '$.sensor_id')::VARCHAR END AS sensor_id,
         CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.temperature') AS DOUBLE)
              WHEN json_extract_string(j, '$.temperature') = 'NaN' AND json_type(j, '$.temperature') = 'VARCHAR' THEN 'NaN'::DOUBLE END AS temperature,
         CASE WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.humidity') AS DOUBLE)
              WHEN json_extract_string(j, '$.humidity') = 'NaN' AND json_type(j, '$.humidity') = 'VARCHAR' THEN 'NaN'::DOUBLE END AS humidity,
         try_strptime(json_extract_string(j, '$.event_time'), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
        FROM (SELECT try(decode(value)) AS t FROM topic_messages WHERE octet_length(value) > 0))
  WHERE j IS NOT NULL
    AND json_type(j, '$.sensor_id') IS NOT NULL AND json_type(j, '$.sensor_id') <> 'NULL'
    AND json_type(j, '$.event_time') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(j, '$.event_time'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(json_extract_string(j, '$.event_time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
), pairs AS (
  SELECT CAST(event_time AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT sensor_id, event_time FROM kept)
  GROUP BY 1
)
SELECT CAST(k.event_time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE k.temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE k.humidity IS NULL) AS null_humidity,
       count(*) - any_value(p.n) AS duplicate_rows
FROM kept k JOIN pairs p ON CAST(k.event_time AS DATE) = p.day
GROUP BY 1
