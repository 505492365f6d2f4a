WITH r0 AS (SELECT *, regexp_replace(body, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS b FROM requests),
r1 AS (SELECT *, coalesce(json_valid(b) AND starts_with(b, '{'), false) AS obj FROM r0),
r2 AS (SELECT *,
    CASE WHEN obj THEN CASE WHEN json_type(b, '$.action') = 'VARCHAR' THEN json_extract_string(b, '$.action') WHEN json_type(b, '$.action') = 'NULL' THEN NULL ELSE json_extract(b, '$.action')::VARCHAR END END AS action,
    CASE WHEN obj THEN upper(coalesce(CASE WHEN json_type(b, '$.chain') = 'VARCHAR' THEN json_extract_string(b, '$.chain') WHEN json_type(b, '$.chain') = 'NULL' THEN NULL ELSE json_extract(b, '$.chain')::VARCHAR END, 'BHX')) END AS ch,
    CASE WHEN obj THEN CASE WHEN json_type(b, '$.storeId') = 'VARCHAR' THEN json_extract_string(b, '$.storeId') WHEN json_type(b, '$.storeId') = 'NULL' THEN NULL ELSE json_extract(b, '$.storeId')::VARCHAR END END AS sid
  FROM r1),
r3 AS (SELECT *, CASE WHEN NOT obj THEN 'dead_letter'
    WHEN coalesce(action, '') <> 'crawl_store' THEN 'ignored'
    WHEN ch NOT IN ('BHX', 'WM') THEN 'ignored'
    WHEN sid IS NULL THEN 'dead_letter' ELSE 'accepted' END AS status FROM r2),
decoded AS (
  SELECT msg_id, received_at, status, action, ch AS chain,
    CASE WHEN status = 'accepted' THEN sid END AS store_id,
    CASE WHEN status = 'accepted' AND ch = 'BHX' THEN coalesce(TRY_CAST(CASE WHEN json_type(b, '$.provinceId') = 'VARCHAR' THEN json_extract_string(b, '$.provinceId') WHEN json_type(b, '$.provinceId') = 'NULL' THEN NULL ELSE json_extract(b, '$.provinceId')::VARCHAR END AS BIGINT), 3) END AS province_id,
    CASE WHEN status = 'accepted' AND ch = 'BHX' THEN coalesce(TRY_CAST(CASE WHEN json_type(b, '$.wardId') = 'VARCHAR' THEN json_extract_string(b, '$.wardId') WHEN json_type(b, '$.wardId') = 'NULL' THEN NULL ELSE json_extract(b, '$.wardId')::VARCHAR END AS BIGINT), 4946) END AS ward_id,
    CASE WHEN status = 'accepted' AND ch = 'BHX' THEN coalesce(TRY_CAST(CASE WHEN json_type(b, '$.districtId') = 'VARCHAR' THEN json_extract_string(b, '$.districtId') WHEN json_type(b, '$.districtId') = 'NULL' THEN NULL ELSE json_extract(b, '$.districtId')::VARCHAR END AS BIGINT), 0) END AS district_id,
    CASE WHEN status = 'accepted' AND ch = 'BHX' THEN coalesce(TRY_CAST(CASE WHEN json_type(b, '$.concurrency') = 'VARCHAR' THEN json_extract_string(b, '$.concurrency') WHEN json_type(b, '$.concurrency') = 'NULL' THEN NULL ELSE json_extract(b, '$.concurrency')::VARCHAR END AS INTEGER), 3)
         WHEN status = 'accepted' AND ch = 'WM' THEN coalesce(TRY_CAST(CASE WHEN json_type(b, '$.concurrency') = 'VARCHAR' THEN json_extract_string(b, '$.concurrency') WHEN json_type(b, '$.concurrency') = 'NULL' THEN NULL ELSE json_extract(b, '$.concurrency')::VARCHAR END AS INTEGER), 2) END AS concurrency,
    CASE WHEN obj THEN CASE WHEN json_type(b, '$.task_id') = 'VARCHAR' THEN json_extract_string(b, '$.task_id') WHEN json_type(b, '$.task_id') = 'NULL' THEN NULL ELSE json_extract(b, '$.task_id')::VARCHAR END END AS task_id,
    CASE WHEN obj THEN CASE WHEN json_type(b, '$.correlationId') = 'VARCHAR' THEN json_extract_string(b, '$.correlationId') WHEN json_type(b, '$.correlationId') = 'NULL' THEN NULL ELSE json_extract(b, '$.correlationId')::VARCHAR END END AS correlation_id
  FROM r3),
p0 AS (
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
, acc AS (SELECT * FROM decoded WHERE status = 'accepted'),
per AS (SELECT chain, store_id, count(DISTINCT msg_id)::BIGINT AS requests,
          count(DISTINCT date_trunc('minute', received_at))::BIGINT AS minutes,
          min(received_at) AS first_at, max(received_at) AS last_at FROM acc GROUP BY ALL),
wm_ok AS (SELECT DISTINCT store_code FROM active_hcm),
bhx_ok AS (SELECT DISTINCT store_id FROM stores WHERE lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' AND store_id IS NOT NULL)
SELECT p.chain, p.store_id, p.requests, p.minutes, p.first_at, p.last_at,
  CASE WHEN p.chain = 'WM' THEN p.store_id IN (SELECT store_code FROM wm_ok)
       ELSE p.store_id IN (SELECT store_id FROM bhx_ok) END AS resolvable
FROM per p
