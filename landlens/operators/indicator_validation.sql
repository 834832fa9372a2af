-- Duplicate, missing and unreadable months of the indicator table.
WITH r AS (SELECT year_month, CASE WHEN regexp_full_match(trim(year_month), '[0-9]{4}-[0-9]{1,2}')
              THEN TRY_CAST(split_part(trim(year_month), '-', 1) || '-' || lpad(split_part(trim(year_month), '-', 2), 2, '0') || '-01' AS DATE) END AS m FROM econ_indicators),
pm AS (SELECT m, count(*) AS n FROM r WHERE m IS NOT NULL GROUP BY m),
cal AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM pm)
SELECT 'duplicate' AS issue, m AS month, CAST(NULL AS VARCHAR) AS raw_year_month, n AS rows FROM pm WHERE n > 1
UNION ALL
SELECT 'missing', cal.m, NULL, 0 FROM cal WHERE cal.m NOT IN (SELECT m FROM pm)
UNION ALL
SELECT 'unreadable', NULL, year_month, count(*) FROM r WHERE m IS NULL GROUP BY year_month
