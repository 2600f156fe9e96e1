SELECT CAST(key AS VARCHAR) AS key_str, count(*) AS records, count(DISTINCT "partition") AS partitions,
       count(*) / (SELECT count(*) FROM topic_messages) AS share
FROM topic_messages
GROUP BY key
