-- Rows landed more than once with identical values.
SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich, chieu_ngang, chieu_dai, duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe, gia_ban, landed_at, count(*) AS copies
FROM listings GROUP BY ALL HAVING count(*) >= 2
