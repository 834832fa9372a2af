-- Rows failing each analysis check per city code.
WITH c AS (
  SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm,
         NOT coalesce(TRY_CAST(gia_ban AS DOUBLE) > 0 AND TRY_CAST(gia_ban AS DOUBLE) < 100, false) AS bad_price,
         NOT coalesce(dien_tich >= 10 AND dien_tich < 1000, false) AS bad_area,
         (CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END) IS NULL AS bad_date,
         quan_huyen IS NULL OR trim(quan_huyen) = '' AS no_district
  FROM listings
)
SELECT city_norm, count(*) AS total_rows,
       count(*) FILTER (WHERE bad_price) AS bad_price_rows,
       count(*) FILTER (WHERE bad_area) AS bad_area_rows,
       count(*) FILTER (WHERE bad_date) AS bad_date_rows,
       count(*) FILTER (WHERE no_district) AS no_district_rows,
       count(*) FILTER (WHERE city_norm IS NOT NULL AND NOT bad_price AND NOT bad_area) AS valid_rows
FROM c GROUP BY city_norm
