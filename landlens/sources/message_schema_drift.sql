-- Fields and JSON types of the usable messages per UTC day.
WITH m AS (
  SELECT CAST(timestamp AS DATE) AS message_date, value AS j FROM listing_messages
  WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
),
declared AS (
  SELECT unnest(['ngay_dang', 'duong_pho', 'phuong_xa', 'quan_huyen', 'thanh_pho', 'dien_tich', 'chieu_ngang', 'chieu_dai',
                 'duong_truoc_nha', 'so_tang', 'so_phong_ngu', 'cho_de_xe', 'gia_ban']) AS field
),
held AS (
  SELECT message_date, field, json_type(j, '$."' || field || '"') AS t
  FROM (SELECT message_date, j, unnest(list_distinct(json_keys(j))) AS field FROM m)
),
missing AS (
  SELECT message_date, field, 'missing' AS t FROM m, declared WHERE NOT list_contains(json_keys(j), field)
),
typed AS (
  SELECT message_date, field,
         CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                WHEN 'NULL' THEN 'null' WHEN 'missing' THEN 'missing' ELSE 'number' END AS json_type
  FROM (SELECT * FROM held UNION ALL SELECT * FROM missing)
)
SELECT message_date, field, json_type, field IN (SELECT field FROM declared) AS declared, count(*) AS messages
FROM typed GROUP BY ALL
