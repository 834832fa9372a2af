-- Mean price per m2 by city and raw district (price product in single precision).
WITH rows AS (
  SELECT
    CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm,
    quan_huyen, gia_ban, dien_tich, TRY_CAST(gia_ban AS DOUBLE) AS price
  FROM listings
)
SELECT city_norm, quan_huyen,
       avg(CAST(TRY_CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE)
           / CAST(CAST(dien_tich AS REAL) AS DOUBLE)) AS gia_tb_m2_trieu
FROM rows
WHERE city_norm IS NOT NULL AND price > 0 AND price < 1000 AND dien_tich >= 10
  AND quan_huyen IS NOT NULL AND trim(quan_huyen) <> ''
GROUP BY city_norm, quan_huyen
ORDER BY city_norm, gia_tb_m2_trieu DESC
