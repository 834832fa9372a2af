-- The district view of what had landed before June 2025, and of all listings.
WITH rows AS (
  SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, quan_huyen, landed_at,
         CAST(TRY_CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(dien_tich AS REAL) AS DOUBLE) AS ppm2
  FROM listings
  WHERE TRY_CAST(gia_ban AS DOUBLE) > 0 AND TRY_CAST(gia_ban AS DOUBLE) < 1000 AND dien_tich >= 10 AND trim(quan_huyen) <> ''
)
SELECT version, city_norm, quan_huyen, avg(ppm2) AS gia_tb_m2_trieu
FROM rows, (VALUES (1), (2)) AS v(version)
WHERE city_norm IS NOT NULL AND (version = 2 OR landed_at < '2025-06-01 00:00:00')
GROUP BY version, city_norm, quan_huyen
