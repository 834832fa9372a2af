-- District mean price per m2 over landed stream records.
WITH m AS (SELECT CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN value END AS j FROM listing_messages WHERE value IS NOT NULL),
p AS (SELECT CASE WHEN json_type(j, '$.thanh_pho') = 'VARCHAR' THEN j ->> '$.thanh_pho' END AS thanh_pho, CASE WHEN json_type(j, '$.quan_huyen') = 'VARCHAR' THEN j ->> '$.quan_huyen' END AS quan_huyen, CASE WHEN json_type(j, '$.dien_tich') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.dien_tich' AS DOUBLE) END AS dien_tich, CASE WHEN json_type(j, '$.gia_ban') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.gia_ban' AS DOUBLE) END AS gia_ban FROM m WHERE j IS NOT NULL),
r AS (SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, * FROM p)
SELECT city_norm, quan_huyen,
       avg(CAST(CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(dien_tich AS REAL) AS DOUBLE)) AS gia_tb_m2_trieu
FROM r WHERE city_norm IS NOT NULL AND gia_ban > 0 AND gia_ban < 1000 AND dien_tich >= 10
  AND quan_huyen IS NOT NULL AND trim(quan_huyen) <> ''
GROUP BY city_norm, quan_huyen
