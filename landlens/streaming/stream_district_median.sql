-- Lower median price per m2 and count per district in closed 5-minute windows (5-minute watermark).
WITH m AS (
  SELECT timestamp AS ts, CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) THEN value END AS j FROM listing_messages WHERE value IS NOT NULL
),
parsed AS (
  SELECT ts, CASE WHEN json_type(j, '$.ngay_dang') = 'VARCHAR' THEN j ->> '$.ngay_dang' END AS ngay_dang, CASE WHEN json_type(j, '$.duong_pho') = 'VARCHAR' THEN j ->> '$.duong_pho' END AS duong_pho, CASE WHEN json_type(j, '$.phuong_xa') = 'VARCHAR' THEN j ->> '$.phuong_xa' END AS phuong_xa, CASE WHEN json_type(j, '$.quan_huyen') = 'VARCHAR' THEN j ->> '$.quan_huyen' END AS quan_huyen,
         CASE WHEN json_type(j, '$.thanh_pho') = 'VARCHAR' THEN j ->> '$.thanh_pho' END AS thanh_pho, CASE WHEN json_type(j, '$.dien_tich') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.dien_tich' AS DOUBLE) END AS dien_tich, CASE WHEN json_type(j, '$.gia_ban') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.gia_ban' AS DOUBLE) END AS gia_ban
  FROM m
),
cityrows AS (
  SELECT *, CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm FROM parsed
),
priced AS (
  SELECT *, CAST(CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(dien_tich AS REAL) AS DOUBLE) AS ppm2
  FROM cityrows
  WHERE city_norm IS NOT NULL AND quan_huyen IS NOT NULL AND gia_ban IS NOT NULL AND CAST(gia_ban AS REAL) > 0
    AND dien_tich IS NOT NULL AND CAST(dien_tich AS REAL) >= 5
),
b AS (SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, city_norm, quan_huyen, ppm2 FROM priced WHERE ts IS NOT NULL)
SELECT window_start AS "@timestamp", window_start, window_start + INTERVAL 5 MINUTE AS window_end, city_norm, quan_huyen,
       quantile_disc(ppm2, 0.5) AS gia_trung_vi_m2_moi, count(*) AS so_luong_tin_trong_cua_so
FROM b
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM priced) - INTERVAL 5 MINUTE
GROUP BY ALL
