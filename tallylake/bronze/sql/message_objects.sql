-- Each message with its value as `body` if that is one JSON object, else null.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
