SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM topic_messages m
JOIN replay_starts s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE s.start_offset = -2 OR m."offset" >= s.start_offset
