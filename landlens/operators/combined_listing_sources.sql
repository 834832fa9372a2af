-- All three feeds as one listing set tagged by source, nothing deduplicated.
WITH m0 AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS obj FROM listing_messages WHERE value IS NOT NULL),
m AS (SELECT *, CASE WHEN obj THEN value END AS j FROM m0),
p AS (
  SELECT partition, "offset", timestamp AS kafka_timestamp,
       CASE WHEN json_type(j, '$.ngay_dang') = 'VARCHAR' THEN j ->> '$.ngay_dang' END AS ngay_dang,
       CASE WHEN json_type(j, '$.duong_pho') = 'VARCHAR' THEN j ->> '$.duong_pho' END AS duong_pho,
       CASE WHEN json_type(j, '$.phuong_xa') = 'VARCHAR' THEN j ->> '$.phuong_xa' END AS phuong_xa,
       CASE WHEN json_type(j, '$.quan_huyen') = 'VARCHAR' THEN j ->> '$.quan_huyen' END AS quan_huyen,
       CASE WHEN json_type(j, '$.thanh_pho') = 'VARCHAR' THEN j ->> '$.thanh_pho' END AS thanh_pho,
       CASE WHEN json_type(j, '$.dien_tich') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.dien_tich' AS DOUBLE) END AS dien_tich,
       CASE WHEN json_type(j, '$.chieu_ngang') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.chieu_ngang' AS DOUBLE) END AS chieu_ngang,
       CASE WHEN json_type(j, '$.chieu_dai') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.chieu_dai' AS DOUBLE) END AS chieu_dai,
       CASE WHEN json_type(j, '$.duong_truoc_nha') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.duong_truoc_nha' AS DOUBLE) END AS duong_truoc_nha,
       CASE WHEN json_type(j, '$.so_tang') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.so_tang' AS INTEGER) END AS so_tang,
       CASE WHEN json_type(j, '$.so_phong_ngu') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.so_phong_ngu' AS INTEGER) END AS so_phong_ngu,
       CASE WHEN json_type(j, '$.cho_de_xe') = 'VARCHAR' THEN j ->> '$.cho_de_xe' END AS cho_de_xe,
       CASE WHEN json_type(j, '$.gia_ban') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.gia_ban' AS DOUBLE) END AS gia_ban
  FROM m WHERE obj
),
cards AS (
  SELECT *,
         CAST(crawled_at AS DATE) AS r,
         lower(trim(date_text)) AS t,
         list_transform(string_split(address_text, ','), lambda x: trim(x)) AS parts,
         trim(replace(replace(size_text, 'KT:', ''), 'm', '')) AS size_body,
         trim(replace(road_text, 'm', '')) AS road_body,
         regexp_extract(area_text, '([0-9.,]+)\s*m', 1) AS area_run,
         coalesce(contains(lower(price_text), 'thỏa thuận'), false) AS is_negotiable,
         regexp_extract(replace(price_text, '.', ''), '([0-9,]+)\s*tỷ', 1) AS b_run,
         regexp_extract(replace(price_text, '.', ''), '([0-9,]+)\s*triệu', 1) AS m_run
  FROM (
    SELECT unnest(s) FROM (
      SELECT arg_max(c, crawled_at) AS s FROM (SELECT *, listing_cards AS c FROM listing_cards) GROUP BY page_no, post_index
    )
  )
),
parsed AS (
  SELECT *,
         CASE
           WHEN contains(t, 'hôm nay') THEN r
           WHEN contains(t, 'hôm qua') THEN r - INTERVAL 1 DAY
           WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
             TRY_CAST(regexp_extract(t, '/([0-9]{4})$', 1) || '-' || lpad(regexp_extract(t, '^[0-9]+/([0-9]+)/', 1), 2, '0')
                      || '-' || lpad(regexp_extract(t, '^([0-9]+)/', 1), 2, '0') AS DATE)
           WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}')
                AND TRY_CAST('2001-' || lpad(regexp_extract(t, '/([0-9]+)$', 1), 2, '0') || '-' || lpad(regexp_extract(t, '^([0-9]+)/', 1), 2, '0') AS DATE) IS NOT NULL THEN
             TRY_CAST(CAST(year(r) AS VARCHAR) || '-' || lpad(regexp_extract(t, '/([0-9]+)$', 1), 2, '0')
                      || '-' || lpad(regexp_extract(t, '^([0-9]+)/', 1), 2, '0') AS DATE)
         END AS date_parsed,
         len(parts) AS n,
         CASE WHEN area_run <> '' THEN TRY_CAST(replace(area_run, ',', '.') AS DOUBLE) END AS dien_tich,
         CASE WHEN size_body NOT IN ('', '...', '---')
              THEN list_filter(list_transform(string_split(size_body, 'x'), lambda p: trim(p)), lambda p: p <> '') END AS size_parts,
         CASE WHEN road_body NOT IN ('', '---') THEN TRY_CAST(replace(road_body, ',', '.') AS DOUBLE) END AS duong_truoc_nha,
         TRY_CAST(nullif(regexp_extract(floors_text, '([0-9]+)', 1), '') AS INTEGER) AS so_tang,
         TRY_CAST(nullif(regexp_extract(bedroom_text, '([0-9]+)', 1), '') AS INTEGER) AS so_phong_ngu,
         CASE WHEN has_parking THEN 'Có' ELSE 'Không' END AS cho_de_xe,
         CASE WHEN is_negotiable THEN NULL
              WHEN b_run <> '' THEN TRY_CAST(replace(b_run, ',', '.') AS DOUBLE)
              WHEN m_run <> '' THEN TRY_CAST(replace(m_run, ',', '.') AS DOUBLE) / 1000 END AS price
  FROM cards
),
extracted AS (
  SELECT *,
         strftime(coalesce(date_parsed, r), '%Y-%m-%d') AS ngay_dang,
         CASE WHEN n >= 4 THEN replace(replace(array_to_string(parts[1:n-3], ', '), 'Đường ', ''), 'Phố ', '') END AS duong_pho,
         CASE WHEN n >= 3 THEN replace(replace(replace(parts[n-2], 'Phường ', ''), 'Xã ', ''), 'Thị trấn ', '') END AS phuong_xa,
         CASE WHEN n >= 2 THEN replace(replace(replace(replace(parts[n-1], 'Quận ', ''), 'Huyện ', ''), 'Thị xã ', ''), 'Thành phố ', '') END AS quan_huyen,
         parts[n] AS thanh_pho,
         TRY_CAST(replace(size_parts[1], ',', '.') AS DOUBLE) AS chieu_ngang,
         CASE WHEN TRY_CAST(replace(size_parts[1], ',', '.') AS DOUBLE) IS NULL THEN size_parts[1] END AS chieu_ngang_text,
         TRY_CAST(replace(size_parts[2], ',', '.') AS DOUBLE) AS chieu_dai,
         CASE WHEN TRY_CAST(replace(size_parts[2], ',', '.') AS DOUBLE) IS NULL THEN size_parts[2] END AS chieu_dai_text
  FROM parsed
),
crawl AS (SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich,
       coalesce(CAST(chieu_ngang AS VARCHAR), chieu_ngang_text) AS chieu_ngang,
       coalesce(CAST(chieu_dai AS VARCHAR), chieu_dai_text) AS chieu_dai,
       duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe,
       CASE WHEN is_negotiable THEN 'Thỏa thuận' ELSE CAST(price AS VARCHAR) END AS gia_ban
FROM extracted WHERE date_text IS NOT NULL AND address_text IS NOT NULL)
SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich, chieu_ngang, chieu_dai, duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe, gia_ban, 'landed' AS source FROM listings
UNION ALL
SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich,
       CAST(chieu_ngang AS VARCHAR), CAST(chieu_dai AS VARCHAR), duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe,
       CAST(gia_ban AS VARCHAR), 'stream'
FROM p
WHERE coalesce(ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, cho_de_xe) IS NOT NULL
   OR coalesce(dien_tich, chieu_ngang, chieu_dai, duong_truoc_nha, gia_ban) IS NOT NULL
   OR coalesce(so_tang, so_phong_ngu) IS NOT NULL
UNION ALL
SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich, chieu_ngang, chieu_dai, duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe, gia_ban, 'crawl' FROM crawl
