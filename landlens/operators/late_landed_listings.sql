-- Per city and posting month, rows landed more than 30 days after posting.
WITH r AS (
  SELECT CASE WHEN contains(lower(trim(thanh_pho)), 'hồ chí minh') THEN 'HoChiMinh'
         WHEN contains(lower(trim(thanh_pho)), 'hà nội') THEN 'HaNoi' END AS city_norm, CASE WHEN regexp_full_match(ngay_dang, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ngay_dang AS DATE) END AS posted, CAST(landed_at AS DATE) AS landed FROM listings
), d AS (
  SELECT city_norm, posted, date_diff('day', posted, landed) AS delay_days FROM r
  WHERE city_norm IS NOT NULL AND posted IS NOT NULL
)
SELECT city_norm, strftime(posted, '%Y-%m') AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE delay_days > 30) AS late_rows, max(delay_days) AS max_delay_days,
       count(*) FILTER (WHERE delay_days > 30) / count(*) AS late_share
FROM d GROUP BY city_norm, month
