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
bl AS (SELECT DISTINCT run_id, chain, kind, store_id, province_id, district_id, ward_id, link, page, http_status, fetched_at, body, j
       FROM p WHERE kind = 'wm_branches' AND error IS NULL),
b1 AS (SELECT run_id, fetched_at, generate_subscripts(json_extract(j, '$.data[*]'), 1) - 1 AS district_pos,
              unnest(json_extract(j, '$.data[*]')) AS d FROM bl),
b2 AS (SELECT run_id, fetched_at, district_pos, generate_subscripts(json_extract(d, '$.wardStores[*]'), 1) - 1 AS ward_pos,
              unnest(json_extract(d, '$.wardStores[*]')) AS w FROM b1),
b3 AS (SELECT run_id, fetched_at, district_pos, ward_pos, generate_subscripts(json_extract(w, '$.stores[*]'), 1) - 1 AS store_pos,
              unnest(json_extract(w, '$.stores[*]')) AS s FROM b2),
branch AS (
  SELECT run_id, fetched_at, CAST(district_pos AS INTEGER) AS district_pos, CAST(ward_pos AS INTEGER) AS ward_pos,
    CAST(store_pos AS INTEGER) AS store_pos,
    json_extract_string(s, '$.storeCode') AS store_code, json_extract_string(s, '$.storeName') AS store_name,
    json_extract_string(s, '$.officeAddress') AS address, json_extract_string(s, '$.provinceCode') AS province_code,
    json_extract_string(s, '$.activeStatus') AS active_status
  FROM b3),
active_hcm AS (SELECT * FROM branch WHERE province_code IN ('HCM') AND (active_status IS NULL OR regexp_replace(active_status, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = ''))
, lists AS (SELECT run_id, fetched_at, row_number() OVER (ORDER BY fetched_at, run_id) AS idx FROM (SELECT DISTINCT run_id, fetched_at FROM branch)),
act AS (SELECT DISTINCT l.idx, b.store_code FROM branch b JOIN lists l USING (run_id, fetched_at)
        WHERE (b.active_status IS NULL OR regexp_replace(b.active_status, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = '') AND b.store_code IS NOT NULL),
ch AS (
  SELECT l.run_id, l.fetched_at, a.store_code, 'added' AS change FROM act a JOIN lists l ON l.idx = a.idx
  WHERE a.idx > 1 AND NOT EXISTS (SELECT 1 FROM act b WHERE b.idx = a.idx - 1 AND b.store_code = a.store_code)
  UNION ALL
  SELECT l.run_id, l.fetched_at, b.store_code, 'removed' FROM act b JOIN lists l ON l.idx = b.idx + 1
  WHERE NOT EXISTS (SELECT 1 FROM act a WHERE a.idx = b.idx + 1 AND a.store_code = b.store_code))
SELECT run_id, fetched_at, store_code, change FROM ch
