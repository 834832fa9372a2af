-- Indicator rows with a readable month and its first day.
SELECT CASE WHEN regexp_full_match(trim(year_month), '[0-9]{4}-[0-9]{1,2}')
              THEN TRY_CAST(split_part(trim(year_month), '-', 1) || '-' || lpad(split_part(trim(year_month), '-', 2), 2, '0') || '-01' AS DATE) END AS month, year_month, interest_rate, inflation_rate, unemployment, gdp_growth, stock_market_index
FROM econ_indicators WHERE (CASE WHEN regexp_full_match(trim(year_month), '[0-9]{4}-[0-9]{1,2}')
              THEN TRY_CAST(split_part(trim(year_month), '-', 1) || '-' || lpad(split_part(trim(year_month), '-', 2), 2, '0') || '-01' AS DATE) END) IS NOT NULL
