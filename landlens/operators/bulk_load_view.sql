-- Documents of the HoChiMinh monthly median view loaded into the index.
WITH rows AS (
  SELECT
    CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm,
    CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END AS d,
    CAST(TRY_CAST(gia_ban AS REAL) * CAST(1000 AS REAL) AS DOUBLE) / CAST(CAST(dien_tich AS REAL) AS DOUBLE) AS ppm2,
    TRY_CAST(gia_ban AS DOUBLE) AS price, dien_tich
  FROM listings
)
SELECT strftime(d, '%Y-%m') AS month, quantile_disc(ppm2, 0.5) AS gia_trung_vi_m2_trieu, avg(ppm2) AS gia_tb_m2_trieu
FROM rows
WHERE city_norm = 'HoChiMinh' AND price > 0 AND dien_tich >= 5 AND d IS NOT NULL
GROUP BY month
