-- Mean price per m2 by city and posting month (yyyy-MM).
WITH rows AS (
  SELECT
    CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm,
    CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END AS d,
    gia_ban, dien_tich, TRY_CAST(gia_ban AS DOUBLE) AS price
  FROM listings
)
SELECT city_norm, strftime(d, '%Y-%m') AS month,
       avg(CAST(TRY_CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE)
           / CAST(CAST(dien_tich AS REAL) AS DOUBLE)) AS gia_tb_m2_trieu
FROM rows
WHERE city_norm IS NOT NULL AND price > 0 AND price < 1000
  AND dien_tich >= 10 AND dien_tich <= 1000 AND d IS NOT NULL
GROUP BY city_norm, month
ORDER BY city_norm, month
