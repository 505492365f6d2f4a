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
    FROM p WHERE kind = 'bhx_stores' AND error IS NULL) WHERE rn = 1),
sx AS (SELECT run_id, province_id, page, fetched_at, generate_subscripts(json_extract(j, '$.data.stores[*]'), 1) - 1 AS pos,
              unnest(json_extract(j, '$.data.stores[*]')) AS e FROM sp),
bstores AS (
  SELECT run_id, province_id, page, CAST(pos AS INTEGER) AS pos, fetched_at, CASE WHEN json_type(e, '$.storeId') = 'VARCHAR' THEN json_extract_string(e, '$.storeId') WHEN json_type(e, '$.storeId') = 'NULL' THEN NULL ELSE json_extract(e, '$.storeId')::VARCHAR END AS store_id,
    TRY_CAST(CASE WHEN json_type(e, '$.wardId') = 'VARCHAR' THEN json_extract_string(e, '$.wardId') WHEN json_type(e, '$.wardId') = 'NULL' THEN NULL ELSE json_extract(e, '$.wardId')::VARCHAR END AS BIGINT) AS ward_id, TRY_CAST(CASE WHEN json_type(e, '$.districtId') = 'VARCHAR' THEN json_extract_string(e, '$.districtId') WHEN json_type(e, '$.districtId') = 'NULL' THEN NULL ELSE json_extract(e, '$.districtId')::VARCHAR END AS BIGINT) AS district_id,
    json_extract_string(e, '$.storeLocation') AS store_location
  FROM sx),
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
, seen AS (
  SELECT 'BHX' AS chain, store_id, run_id, fetched_at, CAST(province_id AS VARCHAR) AS province, district_id, ward_id,
    store_location AS address, page AS p1, pos AS p2, 0 AS p3 FROM bstores
  UNION ALL
  SELECT 'WM', store_code, run_id, fetched_at, province_code, NULL, NULL, address, district_pos, ward_pos, store_pos FROM branch)
SELECT chain, store_id,
  arg_max_null(province, (fetched_at, run_id, -p1, -p2, -p3)) AS province,
  arg_max_null(district_id, (fetched_at, run_id, -p1, -p2, -p3)) AS district_id,
  arg_max_null(ward_id, (fetched_at, run_id, -p1, -p2, -p3)) AS ward_id,
  arg_max_null(address, (fetched_at, run_id, -p1, -p2, -p3)) AS address,
  min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT run_id)::BIGINT AS runs
FROM seen WHERE store_id IS NOT NULL GROUP BY chain, store_id
