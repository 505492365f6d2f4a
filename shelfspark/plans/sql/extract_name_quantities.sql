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
bp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, store_id, link, page
                                 ORDER BY fetched_at DESC, body DESC) AS rn
    FROM p WHERE kind = 'bhx_products') WHERE rn = 1
),
bp2 AS (
  SELECT *,
    CASE WHEN error IS NULL AND coalesce(CASE WHEN json_type(json_extract(j, '$.data.products')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.products')) END, 0) > 0
         THEN CASE WHEN json_type(json_extract(j, '$.data.products')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.data.products')) END ELSE 0 END AS n_products,
    TRY_CAST(json_extract_string(j, '$.data.total') AS BIGINT) AS total
  FROM bp
),
bp3 AS (
  SELECT *,
    sum(n_products) OVER w AS running_rows,
    max(CASE WHEN error IS NOT NULL OR n_products = 0 THEN 1 ELSE 0 END) OVER w AS stopped
  FROM bp2
  WINDOW w AS (PARTITION BY run_id, store_id, link ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
bp4 AS (
  SELECT *, coalesce(max(CASE WHEN running_rows >= coalesce(total, 0) THEN 1 ELSE 0 END)
      OVER (PARTITION BY run_id, store_id, link ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS done_before
  FROM bp3
),
pages AS (
  SELECT *, (stopped = 0 AND done_before = 0) AS kept FROM bp4
),
kept_pages AS (SELECT * FROM pages WHERE kept),
bx AS (
  SELECT run_id, store_id, link, page, fetched_at,
         generate_subscripts(json_extract(j, '$.data.products[*]'), 1) - 1 AS pos,
         unnest(json_extract(j, '$.data.products[*]')) AS e
  FROM kept_pages
),
bhx_products AS (
  SELECT run_id, store_id, link, page, CAST(pos AS INTEGER) AS pos, fetched_at,
    CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id')
         WHEN json_type(e, '$.id') IN ('NULL') THEN NULL ELSE json_extract(e, '$.id')::VARCHAR END AS id,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.url') AS url,
    json_extract_string(e, '$.avatar') AS avatar,
    json_extract_string(e, '$.promotionText') AS promotion_text,
    json_extract_string(e, '$.unit') AS unit,
    CASE WHEN json_type(e, '$.netUnitValue') = 'VARCHAR' THEN json_extract_string(e, '$.netUnitValue')
         WHEN json_type(e, '$.netUnitValue') = 'NULL' THEN NULL
         ELSE json_extract(e, '$.netUnitValue')::VARCHAR END AS net_unit_value,
    from_json(json_extract(e, '$.productPrices'), '[{"price":"DOUBLE","sysPrice":"DOUBLE","discountPercent":"DOUBLE","startTime":"VARCHAR","dueTime":"VARCHAR","poDate":"VARCHAR"}]') AS product_prices,
    from_json(json_extract(e, '$.lstCampaingInfo'), '[{"productPrice":{"price":"DOUBLE","sysPrice":"DOUBLE","discountPercent":"DOUBLE","startTime":"VARCHAR","dueTime":"VARCHAR","poDate":"VARCHAR"}}]') AS campaigns
  FROM bx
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
),
bhx_l AS (
  SELECT 'BHX' AS chain, *, CASE WHEN (id IS NULL OR regexp_replace(id, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') IN ('', '0')) THEN 'missing_id'
    WHEN (net_unit_value IS NOT NULL AND NOT regexp_matches(regexp_replace(net_unit_value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN 'bad_number' END AS reject_reason
  FROM bhx_products
),
wm_l AS (
  SELECT 'WM' AS chain, *, CASE WHEN (id IS NULL OR regexp_replace(id, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') IN ('', '0')) THEN 'missing_id'
    WHEN (sku IS NULL OR regexp_replace(sku, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = '') THEN 'missing_sku'
    WHEN (name IS NULL OR regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') = '') THEN 'blank_name'
    WHEN (price IS NOT NULL AND NOT regexp_matches(regexp_replace(price, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) OR (sale_price IS NOT NULL AND NOT regexp_matches(regexp_replace(sale_price, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) OR (quantity_per_unit IS NOT NULL AND NOT regexp_matches(regexp_replace(quantity_per_unit, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN 'bad_number' END AS reject_reason
  FROM wm_items
)
, qin AS (
  SELECT chain, run_id, store_id, link, page, pos, lower(coalesce(name, '')) AS s, lower(coalesce(unit, '')) AS u,
    coalesce(TRY_CAST(regexp_replace(net_unit_value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE), 0) AS v FROM bhx_l WHERE reject_reason IS NULL
  UNION ALL
  SELECT chain, run_id, store_id, link, page, pos, lower(coalesce(name, '')), lower(coalesce(uom, '')),
    coalesce(TRY_CAST(regexp_replace(quantity_per_unit, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE), 1) FROM wm_l WHERE reject_reason IS NULL),
qn AS (SELECT *, 
  CASE
    WHEN (regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 2) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 2) AS DOUBLE)) END)
    WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) END)
    WHEN len(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)) > 0 THEN TRY_CAST(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)[-1] AS DOUBLE)
    ELSE 1.0 END AS name_value,
  CASE
    WHEN (regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) END)
    WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) END)
    WHEN len(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)) > 0 THEN regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 2)[-1]
    ELSE u END AS name_unit FROM qin)
SELECT chain, run_id, store_id, link, page, pos, name_value, name_unit FROM qn
