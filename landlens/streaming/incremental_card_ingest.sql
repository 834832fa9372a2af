-- After any number of restarts the target holds every card row exactly once.
SELECT page_no, post_index, crawled_at, date_text, address_text, area_text, size_text, road_text,
       floors_text, bedroom_text, price_text, has_parking
FROM listing_cards
