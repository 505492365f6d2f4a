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
wp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, store_id, link, page ORDER BY fetched_at DESC, body DESC) AS rn
    FROM p WHERE kind = 'wm_items' AND error IS NULL) WHERE rn = 1
),
wx AS (
  SELECT run_id, store_id, link, page, fetched_at,
    CASE WHEN fc = '[' THEN json_extract(j, '$[*]') ELSE json_extract(j, '$.data.items[*]') END AS arr
  FROM wp
),
wx2 AS (
  SELECT run_id, store_id, link, page, fetched_at, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS e FROM wx
),
wm_items AS (
  SELECT run_id, store_id, link, page, CAST(pos AS INTEGER) AS pos, fetched_at,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') WHEN json_type(e, '$.id') = 'NULL' THEN NULL ELSE json_extract(e, '$.id')::VARCHAR END AS id,
    CASE WHEN json_type(e, '$.sku') = 'VARCHAR' THEN json_extract_string(e, '$.sku') WHEN json_type(e, '$.sku') = 'NULL' THEN NULL ELSE json_extract(e, '$.sku')::VARCHAR END AS sku,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN json_type(e, '$.name') = 'NULL' THEN NULL ELSE json_extract(e, '$.name')::VARCHAR END AS name,
    CASE WHEN json_type(e, '$.brandName') = 'VARCHAR' THEN json_extract_string(e, '$.brandName') WHEN json_type(e, '$.brandName') = 'NULL' THEN NULL ELSE json_extract(e, '$.brandName')::VARCHAR END AS brand_name,
    CASE WHEN json_type(e, '$.price') = 'VARCHAR' THEN json_extract_string(e, '$.price') WHEN json_type(e, '$.price') = 'NULL' THEN NULL ELSE json_extract(e, '$.price')::VARCHAR END AS price,
    CASE WHEN json_type(e, '$.salePrice') = 'VARCHAR' THEN json_extract_string(e, '$.salePrice') WHEN json_type(e, '$.salePrice') = 'NULL' THEN NULL ELSE json_extract(e, '$.salePrice')::VARCHAR END AS sale_price,
    CASE WHEN json_type(e, '$.uom') = 'VARCHAR' THEN json_extract_string(e, '$.uom') WHEN json_type(e, '$.uom') = 'NULL' THEN NULL ELSE json_extract(e, '$.uom')::VARCHAR END AS uom,
    CASE WHEN json_type(e, '$.quantityPerUnit') = 'VARCHAR' THEN json_extract_string(e, '$.quantityPerUnit') WHEN json_type(e, '$.quantityPerUnit') = 'NULL' THEN NULL ELSE json_extract(e, '$.quantityPerUnit')::VARCHAR END AS quantity_per_unit,
    CASE WHEN json_type(e, '$.mediaUrl') = 'VARCHAR' THEN json_extract_string(e, '$.mediaUrl') WHEN json_type(e, '$.mediaUrl') = 'NULL' THEN NULL ELSE json_extract(e, '$.mediaUrl')::VARCHAR END AS media_url,
    CASE WHEN json_type(e, '$.promotionText') = 'VARCHAR' THEN json_extract_string(e, '$.promotionText') WHEN json_type(e, '$.promotionText') = 'NULL' THEN NULL ELSE json_extract(e, '$.promotionText')::VARCHAR END AS promotion_text
  FROM wx2
)
SELECT * FROM wm_items
