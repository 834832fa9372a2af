-- Unusable messages with the reason.
SELECT partition, "offset", timestamp,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT json_valid(value) THEN 'not_json'
            WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS reason
FROM listing_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
