-- Properties with at least two asking prices over their posting dates.
WITH typed AS (
  SELECT ngay_dang,
         coalesce(duong_pho, 'Unknown') AS duong_pho,
         coalesce(phuong_xa, 'Unknown') AS phuong_xa,
         quan_huyen, thanh_pho,
         TRY_CAST(dien_tich AS REAL) AS dien_tich,
         coalesce(TRY_CAST(chieu_ngang AS REAL), CAST(0 AS REAL)) AS chieu_ngang,
         coalesce(TRY_CAST(chieu_dai AS REAL), CAST(0 AS REAL)) AS chieu_dai,
         duong_truoc_nha,
         coalesce(so_tang, 0) AS so_tang,
         coalesce(so_phong_ngu, 0) AS so_phong_ngu,
         cho_de_xe,
         TRY_CAST(gia_ban AS REAL) AS gia_ban,
         landed_at,
         CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm
  FROM listings WHERE duong_pho IS NOT NULL AND trim(quan_huyen) <> ''
),
enriched AS (
  SELECT *,
         trim(regexp_replace(trim(lower(quan_huyen)), 'quận|quan|district|huyen|huyện', '', 'g')) AS quan_huyen_clean,
         CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END AS ngay_dang_parsed,
         CAST(gia_ban * CAST(1000 AS REAL) AS DOUBLE) / CAST(dien_tich AS DOUBLE) AS gia_m2_trieu,
         CASE WHEN chieu_ngang > 0 THEN CAST(chieu_dai AS DOUBLE) / CAST(chieu_ngang AS DOUBLE) ELSE 0.0 END AS shape_ratio,
         CAST(so_phong_ngu AS DOUBLE) * 100 / CAST(dien_tich AS DOUBLE) AS rooms_per_100sqm,
         lower(trim(duong_pho)) AS k_street,
         lower(trim(quan_huyen)) AS k_district,
         CAST(trunc(dien_tich) AS INTEGER) AS k_area
  FROM typed
  WHERE city_norm IS NOT NULL AND gia_ban > 0 AND gia_ban < 100 AND dien_tich >= 10 AND dien_tich < 1000
),
by_date AS (
  SELECT city_norm, k_street, k_district, k_area, ngay_dang_parsed AS d, min(gia_ban) AS price
  FROM enriched WHERE ngay_dang_parsed IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, lag(price) OVER (PARTITION BY city_norm, k_street, k_district, k_area ORDER BY d) AS before FROM by_date
)
SELECT city_norm, k_street AS street, k_district AS district, k_area AS area_whole,
       count(*) AS posting_dates, count(*) FILTER (WHERE price <> before) AS price_changes,
       min(d) AS first_date, arg_min(price, d) AS first_price, max(d) AS last_date, arg_max(price, d) AS last_price,
       (CAST(arg_max(price, d) AS DOUBLE) / CAST(arg_min(price, d) AS DOUBLE) - 1) * 100 AS change_pct
FROM steps GROUP BY ALL HAVING count(DISTINCT price) >= 2
