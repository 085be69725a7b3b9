SELECT recording_id, source_id
FROM (SELECT DISTINCT * FROM recording_source)
GROUP BY ALL
HAVING count(*) = 1
