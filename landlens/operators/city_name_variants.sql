-- Distinct raw city values with counts and city code.
SELECT thanh_pho, CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, count(*) AS row_count
FROM listings GROUP BY thanh_pho
