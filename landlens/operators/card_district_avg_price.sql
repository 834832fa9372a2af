-- Mean price per m2 per city and district from the latest card crawls.
WITH cards AS (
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
rows AS (
  SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, quan_huyen, price, dien_tich
  FROM extracted WHERE date_text IS NOT NULL AND address_text IS NOT NULL
)
SELECT city_norm, quan_huyen, count(*) AS listing_count, avg(price * 1000 / dien_tich) AS avg_price_m2
FROM rows
WHERE city_norm IS NOT NULL AND price > 0 AND price < 1000 AND dien_tich >= 10
  AND quan_huyen IS NOT NULL AND trim(quan_huyen) <> ''
GROUP BY city_norm, quan_huyen
