-- Landed messages: every message whose value is a JSON object.
SELECT partition, "offset", value FROM listing_messages WHERE value IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
