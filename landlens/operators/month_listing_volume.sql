-- Rows, priced rows and distinct raw districts per city and posting month.
WITH r AS (
  SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, strftime(CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END, '%Y-%m') AS month,
         TRY_CAST(gia_ban AS DOUBLE) > 0 AS priced,
         CASE WHEN quan_huyen IS NOT NULL AND trim(quan_huyen) <> '' THEN quan_huyen END AS district
  FROM listings
)
SELECT city_norm, month, count(*) AS listing_count, count(*) FILTER (WHERE priced) AS priced_count,
       count(DISTINCT district) AS distinct_districts
FROM r WHERE city_norm IS NOT NULL GROUP BY city_norm, month
