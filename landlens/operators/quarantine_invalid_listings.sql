-- Rows no analysis can use, with the first failed check.
WITH r AS (
  SELECT *, CASE
      WHEN (CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END) IS NULL THEN 'unknown_city'
      WHEN NOT coalesce(TRY_CAST(gia_ban AS DOUBLE) > 0, false) THEN 'bad_price'
      WHEN NOT coalesce(dien_tich > 0, false) THEN 'bad_area'
      WHEN (CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END) IS NULL THEN 'bad_date' END AS reason
  FROM listings
)
SELECT * FROM r WHERE reason IS NOT NULL
