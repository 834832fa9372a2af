-- Raw district spellings per city with their cleaned name.
WITH r AS (SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, quan_huyen FROM listings)
SELECT city_norm, quan_huyen,
       trim(regexp_replace(trim(lower(quan_huyen)), 'quận|quan|district|huyen|huyện', '', 'g')) AS quan_huyen_clean,
       count(*) AS row_count
FROM r WHERE city_norm IS NOT NULL GROUP BY city_norm, quan_huyen
