WITH q0 AS (SELECT *, regexp_extract(coalesce(body, ''), '^\s*(\S)', 1) AS fc, coalesce(json_valid(body), false) AS valid FROM payloads),
q AS (SELECT *, valid AND (fc = '{' OR (kind = 'wm_items' AND fc = '[')) AS ok, CASE WHEN valid THEN body END AS j FROM q0)
SELECT run_id, chain, kind, store_id, link, page, http_status, fetched_at, ok AS parse_ok,
  CASE WHEN NOT ok THEN NULL
    WHEN kind = 'bhx_products' THEN CASE WHEN json_type(json_extract(j, '$.data.products')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.products')) END
    WHEN kind = 'bhx_stores' THEN CASE WHEN json_type(json_extract(j, '$.data.stores')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.stores')) END
    WHEN kind = 'bhx_provinces' THEN CASE WHEN json_type(json_extract(j, '$.data.provinces')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.provinces')) END
    WHEN kind = 'bhx_menus' THEN CASE WHEN json_type(json_extract(j, '$.data.menus')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.menus')) END
    WHEN kind IN ('wm_categories', 'wm_branches') THEN CASE WHEN json_type(json_extract(j, '$.data')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data')) END
    WHEN kind = 'wm_items' AND fc = '[' THEN CASE WHEN json_type(json_extract(j, '$')) = 'ARRAY' THEN json_array_length(json_extract(j, '$')) END
    WHEN kind = 'wm_items' THEN CASE WHEN json_type(json_extract(j, '$.data.items')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.items')) END
  END::BIGINT AS data_rows
FROM q
