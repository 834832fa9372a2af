-- Per-city coverage of the clean table: records, districts, month span and gaps.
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
  FROM listings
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
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY city_norm, k_street, k_district, k_area, gia_ban
      ORDER BY (ngay_dang_parsed IS NULL), ngay_dang_parsed, ngay_dang ASC NULLS FIRST, duong_pho ASC NULLS FIRST, phuong_xa ASC NULLS FIRST, quan_huyen ASC NULLS FIRST, thanh_pho ASC NULLS FIRST, dien_tich ASC NULLS FIRST, chieu_ngang ASC NULLS FIRST, chieu_dai ASC NULLS FIRST, duong_truoc_nha ASC NULLS FIRST, so_tang ASC NULLS FIRST, so_phong_ngu ASC NULLS FIRST, cho_de_xe ASC NULLS FIRST, gia_ban ASC NULLS FIRST, landed_at ASC NULLS FIRST, city_norm ASC NULLS FIRST, quan_huyen_clean ASC NULLS FIRST) AS rn
  FROM enriched
),
clean AS (
  SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich, chieu_ngang, chieu_dai,
         duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe, gia_ban, landed_at, city_norm,
         quan_huyen_clean, ngay_dang_parsed,
         year(ngay_dang_parsed) AS year, month(ngay_dang_parsed) AS month,
         CAST(year(ngay_dang_parsed) AS VARCHAR) || '-' || CAST(month(ngay_dang_parsed) AS VARCHAR) AS year_month,
         gia_m2_trieu, shape_ratio, rooms_per_100sqm
  FROM ranked WHERE rn = 1
),
c AS (
  SELECT city_norm, count(*) AS records, count(DISTINCT quan_huyen_clean) AS districts,
         count(*) FILTER (WHERE ngay_dang_parsed IS NULL) AS undated,
         min(date_trunc('month', ngay_dang_parsed)) AS f, max(date_trunc('month', ngay_dang_parsed)) AS l,
         count(DISTINCT date_trunc('month', ngay_dang_parsed)) AS months_with_data
  FROM clean GROUP BY city_norm
)
SELECT city_norm, records, districts, undated, strftime(f, '%Y-%m') AS first_month, strftime(l, '%Y-%m') AS last_month,
       months_with_data,
       coalesce(date_diff('month', f, l) + 1 - months_with_data, 0)::BIGINT AS months_missing,
       months_with_data >= 12 AS cycle_ready
FROM c
