WITH r AS (
  SELECT topic, "partition", "offset", key, value FROM topic_messages WHERE value IS NOT NULL
), g AS (
  SELECT topic, "partition", key, value, min("offset") AS first_offset, count(*) AS copies
  FROM r GROUP BY topic, "partition", key, value
)
SELECT r.topic, r."partition", r."offset", g.first_offset, g.copies
FROM r JOIN g ON r.topic = g.topic AND r."partition" = g."partition"
             AND r.key IS NOT DISTINCT FROM g.key AND r.value = g.value
WHERE g.copies > 1 AND r."offset" > g.first_offset
