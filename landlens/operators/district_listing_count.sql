-- Listing rows by city and raw district.
WITH rows AS (
  SELECT
    CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm,
    quan_huyen
  FROM listings
)
SELECT city_norm, quan_huyen, count(*) AS so_luong_tin
FROM rows
WHERE city_norm IS NOT NULL AND quan_huyen IS NOT NULL AND trim(quan_huyen) <> ''
GROUP BY city_norm, quan_huyen
ORDER BY city_norm, so_luong_tin DESC
