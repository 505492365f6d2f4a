WITH p0 AS (
  SELECT *, regexp_extract(coalesce(body, ''), '^\s*(\S)', 1) AS fc,
         coalesce(json_valid(body), false) AS valid
  FROM payloads
),
p AS (
  SELECT *, CASE WHEN valid THEN body END AS j,
    CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'http'
      WHEN NOT (valid AND (fc = '{' OR (kind = 'wm_items' AND fc = '['))) THEN 'no_data'
      WHEN kind = 'wm_items' AND fc = '[' THEN NULL
      WHEN json_extract(CASE WHEN valid THEN body END, '$.data') IS NULL
        OR json_type(json_extract(CASE WHEN valid THEN body END, '$.data')) = 'NULL' THEN 'no_data'
      WHEN kind = 'bhx_menus' AND NOT coalesce(
        json_type(json_extract(body, '$.code')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND CAST(json_extract(body, '$.code') AS DOUBLE) = 0, false) THEN 'code'
      WHEN kind = 'wm_categories' AND NOT coalesce(
        json_type(json_extract(body, '$.code')) = 'VARCHAR'
        AND json_extract_string(body, '$.code') = 'S200', false) THEN 'code'
    END AS error
  FROM p0
),
sp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, province_id, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM p WHERE kind = 'bhx_stores' AND error IS NULL) WHERE rn = 1
),
sx AS (
  SELECT run_id, province_id, page, generate_subscripts(json_extract(j, '$.data.stores[*]'), 1) - 1 AS pos,
         unnest(json_extract(j, '$.data.stores[*]')) AS e
  FROM sp
)
SELECT run_id, province_id, page, CAST(pos AS INTEGER) AS pos,
  CASE WHEN json_type(e, '$.storeId') = 'VARCHAR' THEN json_extract_string(e, '$.storeId') WHEN json_type(e, '$.storeId') = 'NULL' THEN NULL ELSE json_extract(e, '$.storeId')::VARCHAR END AS store_id,
  TRY_CAST(CASE WHEN json_type(e, '$.wardId') = 'VARCHAR' THEN json_extract_string(e, '$.wardId') WHEN json_type(e, '$.wardId') = 'NULL' THEN NULL ELSE json_extract(e, '$.wardId')::VARCHAR END AS BIGINT) AS ward_id,
  TRY_CAST(CASE WHEN json_type(e, '$.districtId') = 'VARCHAR' THEN json_extract_string(e, '$.districtId') WHEN json_type(e, '$.districtId') = 'NULL' THEN NULL ELSE json_extract(e, '$.districtId')::VARCHAR END AS BIGINT) AS district_id,
  json_extract_string(e, '$.storeLocation') AS store_location
FROM sx
