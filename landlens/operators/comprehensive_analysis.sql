-- Summary report of the market-analysis job (the run timestamp is left out: it is the run time).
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
dated AS (
  SELECT *, date_trunc('month', ngay_dang_parsed) AS md FROM clean WHERE ngay_dang_parsed IS NOT NULL
),
panel AS (
  SELECT city_norm, quan_huyen_clean, md, avg(gia_m2_trieu) AS a, count(*) AS n
  FROM dated GROUP BY city_norm, quan_huyen_clean, md
),
hot AS (
  SELECT city_norm, quan_huyen_clean,
         arg_max(a, md) AS latest_price, max(md) AS lmd, arg_max(n, md) AS latest_count,
         arg_min(a, md) AS earliest_price, min(md) AS emd
  FROM panel GROUP BY city_norm, quan_huyen_clean
),
hotspots AS (
  SELECT city_norm, quan_huyen_clean, latest_price,
         CAST(year(lmd) AS VARCHAR) || '-' || CAST(month(lmd) AS VARCHAR) AS latest_month,
         latest_count, earliest_price,
         CAST(year(emd) AS VARCHAR) || '-' || CAST(month(emd) AS VARCHAR) AS earliest_month,
         latest_price - earliest_price AS price_growth,
         CASE WHEN earliest_price <> 0 THEN (latest_price / earliest_price - 1) * 100 END AS growth_pct
  FROM hot
),
citym AS (
  SELECT city_norm, md, avg(gia_m2_trieu) AS a FROM dated GROUP BY city_norm, md
),
cyc0 AS (
  SELECT city_norm, md, a,
         count(*) OVER (PARTITION BY city_norm) AS months,
         avg(a) OVER (PARTITION BY city_norm ORDER BY md ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
         avg(a) OVER (PARTITION BY city_norm ORDER BY md ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma6,
         avg(a) OVER (PARTITION BY city_norm ORDER BY md ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma12,
         count(*) OVER (PARTITION BY city_norm ORDER BY md ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS frame12
  FROM citym
),
cyc AS (
  SELECT *,
         CASE WHEN ma3 > ma6 THEN 'up' WHEN ma3 < ma6 THEN 'down' ELSE 'flat' END AS short_trend,
         CASE WHEN ma6 > ma12 THEN 'up' WHEN ma6 < ma12 THEN 'down' ELSE 'flat' END AS long_trend
  FROM cyc0 WHERE months >= 12
),
cycle AS (
  SELECT *, CASE WHEN short_trend = 'up' AND long_trend = 'up' THEN 'Strong Growth'
                 WHEN short_trend = 'up' AND long_trend = 'down' THEN 'Recovery'
                 WHEN short_trend = 'down' AND long_trend = 'up' THEN 'Slowing/Peak'
                 WHEN short_trend = 'down' AND long_trend = 'down' THEN 'Decline'
                 ELSE 'Stable' END AS market_phase
  FROM cyc
),
counts AS (SELECT city_norm, count(*) AS r FROM clean GROUP BY city_norm),
hs AS (SELECT city_norm, count(*) FILTER (WHERE growth_pct > 20) AS hc, avg(growth_pct) AS g FROM hotspots GROUP BY city_norm),
ph AS (SELECT city_norm, arg_max(market_phase, md) AS market_phase FROM cycle GROUP BY city_norm),
summary AS (
  SELECT c.city_norm, coalesce(hs.hc, 0)::BIGINT AS hotspot_count, hs.g AS avg_price_growth, ph.market_phase
  FROM counts c LEFT JOIN hs USING (city_norm) LEFT JOIN ph USING (city_norm)
)
SELECT (SELECT coalesce(sum(r), 0) FROM counts)::BIGINT AS total_records_analyzed,
       {'hotspot_count': coalesce((SELECT hotspot_count FROM summary WHERE city_norm = 'HaNoi'), 0)::BIGINT,
        'avg_price_growth': (SELECT avg_price_growth FROM summary WHERE city_norm = 'HaNoi'),
        'market_phase': (SELECT market_phase FROM summary WHERE city_norm = 'HaNoi')} AS HaNoi,
       {'hotspot_count': coalesce((SELECT hotspot_count FROM summary WHERE city_norm = 'HoChiMinh'), 0)::BIGINT,
        'avg_price_growth': (SELECT avg_price_growth FROM summary WHERE city_norm = 'HoChiMinh'),
        'market_phase': (SELECT market_phase FROM summary WHERE city_norm = 'HoChiMinh')} AS HoChiMinh
