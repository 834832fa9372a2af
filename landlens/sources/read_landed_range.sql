-- Listing rows landed between 2024-01-01 and 2024-03-31 (UTC days).
SELECT ngay_dang, duong_pho, phuong_xa, quan_huyen, thanh_pho, dien_tich, chieu_ngang, chieu_dai, duong_truoc_nha, so_tang, so_phong_ngu, cho_de_xe, gia_ban, landed_at FROM listings
WHERE CAST(landed_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
