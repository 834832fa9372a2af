-- Latest crawl of each card position with its number of crawls.
SELECT unnest(s), crawl_count FROM (
  SELECT arg_max(c, crawled_at) AS s, count(DISTINCT crawled_at) AS crawl_count
  FROM (SELECT *, listing_cards AS c FROM listing_cards)
  GROUP BY page_no, post_index
)
