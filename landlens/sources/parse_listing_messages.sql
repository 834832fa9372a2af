-- Typed listing fields of each message with a value.
WITH m0 AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS obj FROM listing_messages WHERE value IS NOT NULL),
m AS (SELECT *, CASE WHEN obj THEN value END AS j FROM m0),
p AS (
  SELECT partition, "offset", timestamp AS kafka_timestamp,
       CASE WHEN json_type(j, '$.ngay_dang') = 'VARCHAR' THEN j ->> '$.ngay_dang' END AS ngay_dang,
       CASE WHEN json_type(j, '$.duong_pho') = 'VARCHAR' THEN j ->> '$.duong_pho' END AS duong_pho,
       CASE WHEN json_type(j, '$.phuong_xa') = 'VARCHAR' THEN j ->> '$.phuong_xa' END AS phuong_xa,
       CASE WHEN json_type(j, '$.quan_huyen') = 'VARCHAR' THEN j ->> '$.quan_huyen' END AS quan_huyen,
       CASE WHEN json_type(j, '$.thanh_pho') = 'VARCHAR' THEN j ->> '$.thanh_pho' END AS thanh_pho,
       CASE WHEN json_type(j, '$.dien_tich') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.dien_tich' AS DOUBLE) END AS dien_tich,
       CASE WHEN json_type(j, '$.chieu_ngang') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.chieu_ngang' AS DOUBLE) END AS chieu_ngang,
       CASE WHEN json_type(j, '$.chieu_dai') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.chieu_dai' AS DOUBLE) END AS chieu_dai,
       CASE WHEN json_type(j, '$.duong_truoc_nha') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.duong_truoc_nha' AS DOUBLE) END AS duong_truoc_nha,
       CASE WHEN json_type(j, '$.so_tang') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.so_tang' AS INTEGER) END AS so_tang,
       CASE WHEN json_type(j, '$.so_phong_ngu') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.so_phong_ngu' AS INTEGER) END AS so_phong_ngu,
       CASE WHEN json_type(j, '$.cho_de_xe') = 'VARCHAR' THEN j ->> '$.cho_de_xe' END AS cho_de_xe,
       CASE WHEN json_type(j, '$.gia_ban') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.gia_ban' AS DOUBLE) END AS gia_ban
  FROM m WHERE obj
)
SELECT * FROM p
UNION ALL
SELECT partition, "offset", timestamp, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM m WHERE NOT obj
