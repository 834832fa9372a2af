-- Listing rows whose price is a number above 1000.
SELECT * FROM listings WHERE TRY_CAST(gia_ban AS DOUBLE) > 1000
