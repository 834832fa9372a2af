-- Alerts per city and district in closed 5-minute windows of a single-batch run.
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
vrows AS (
  SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, quan_huyen, gia_ban AS g, dien_tich AS a, TRY_CAST(gia_ban AS DOUBLE) AS price
  FROM listings
),
view AS (
  SELECT city_norm, quan_huyen,
         avg(CAST(TRY_CAST(g AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(a AS REAL) AS DOUBLE)) AS ref
  FROM vrows
  WHERE city_norm IS NOT NULL AND price > 0 AND price < 1000 AND a >= 10
    AND quan_huyen IS NOT NULL AND trim(quan_huyen) <> ''
  GROUP BY city_norm, quan_huyen
),
priced AS (
  SELECT *, CAST(CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(dien_tich AS REAL) AS DOUBLE) AS ppm2
  FROM cityrows
  WHERE city_norm IS NOT NULL AND quan_huyen IS NOT NULL AND gia_ban IS NOT NULL AND CAST(gia_ban AS REAL) > 0
    AND dien_tich IS NOT NULL AND CAST(dien_tich AS REAL) >= 5
),
alerts AS (
  SELECT p.ts AS "@timestamp", p.ngay_dang, p.duong_pho, p.phuong_xa, p.quan_huyen, p.city_norm AS thanh_pho_norm,
         p.dien_tich, p.gia_ban, p.ppm2 AS gia_tren_m2_moi, v.ref AS gia_tham_chieu_m2,
         (p.ppm2 - v.ref) / v.ref AS phan_tram_chenh_lech
  FROM priced p JOIN view v ON v.city_norm = p.city_norm AND v.quan_huyen = p.quan_huyen
  WHERE v.ref > 0 AND abs((p.ppm2 - v.ref) / v.ref) > 0.3
),
b AS (SELECT to_timestamp(floor(epoch_us("@timestamp") / 300000000) * 300) AS window_start, thanh_pho_norm, quan_huyen FROM alerts)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, thanh_pho_norm, quan_huyen, count(*) AS alert_count
FROM b
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max("@timestamp") FROM alerts) - INTERVAL 10 MINUTE
GROUP BY ALL
