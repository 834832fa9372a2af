-- Count, mean and lower median price per m2 by city and raw district.
WITH rows AS (
  SELECT
    CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm,
    quan_huyen, dien_tich, TRY_CAST(gia_ban AS DOUBLE) AS price,
    CAST(TRY_CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE)
      / CAST(CAST(dien_tich AS REAL) AS DOUBLE) AS ppm2
  FROM listings
)
SELECT city_norm, quan_huyen, count(*) AS listing_count, avg(ppm2) AS avg_price_m2,
       quantile_disc(ppm2, 0.5) AS median_price_m2
FROM rows
WHERE city_norm IS NOT NULL AND price > 0 AND price < 1000 AND dien_tich >= 10
  AND quan_huyen IS NOT NULL AND trim(quan_huyen) <> ''
GROUP BY city_norm, quan_huyen
