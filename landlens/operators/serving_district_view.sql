-- Mean price per m2 by district over listings landed before 8 June 2025 and messages from then on.
WITH m AS (
  SELECT CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN value END AS j
  FROM listing_messages WHERE timestamp >= '2025-06-08 00:00:00'
),
rows AS (
  SELECT true AS landed, thanh_pho, quan_huyen, dien_tich, TRY_CAST(gia_ban AS DOUBLE) AS gia_ban
  FROM listings WHERE landed_at < '2025-06-08 00:00:00'
  UNION ALL
  SELECT false, CASE WHEN json_type(j, '$.thanh_pho') = 'VARCHAR' THEN j ->> '$.thanh_pho' END, CASE WHEN json_type(j, '$.quan_huyen') = 'VARCHAR' THEN j ->> '$.quan_huyen' END,
         CASE WHEN json_type(j, '$.dien_tich') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.dien_tich' AS DOUBLE) END, CASE WHEN json_type(j, '$.gia_ban') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.gia_ban' AS DOUBLE) END
  FROM m WHERE j IS NOT NULL
),
priced AS (
  SELECT landed, CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, quan_huyen,
         CAST(CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(dien_tich AS REAL) AS DOUBLE) AS ppm2
  FROM rows WHERE gia_ban > 0 AND gia_ban < 1000 AND dien_tich >= 10 AND trim(quan_huyen) <> ''
)
SELECT city_norm, quan_huyen, count(*) FILTER (WHERE landed) AS batch_count, count(*) FILTER (WHERE NOT landed) AS stream_count,
       avg(ppm2) FILTER (WHERE landed) AS batch_gia_tb_m2_trieu, avg(ppm2) AS gia_tb_m2_trieu
FROM priced WHERE city_norm IS NOT NULL GROUP BY city_norm, quan_huyen
