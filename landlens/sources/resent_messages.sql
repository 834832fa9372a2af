-- Values carried by two or more messages.
SELECT value, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS spread_seconds
FROM listing_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
