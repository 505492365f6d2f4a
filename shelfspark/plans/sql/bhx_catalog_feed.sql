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
),
menu_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, store_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM p WHERE kind = 'bhx_menus' AND error IS NULL) WHERE rn = 1
),
m1 AS (
  SELECT run_id, store_id, fetched_at, province_id, ward_id, district_id,
    generate_subscripts(json_extract(j, '$.data.menus[*]'), 1) - 1 AS menu_pos,
    unnest(json_extract(j, '$.data.menus[*]')) AS m
  FROM menu_rows
),
m2 AS (
  SELECT run_id, store_id, fetched_at, province_id, ward_id, district_id, menu_pos,
    json_extract_string(m, '$.name') AS parent_menu,
    generate_subscripts(json_extract(m, '$.childrens[*]'), 1) - 1 AS child_pos,
    unnest(json_extract(m, '$.childrens[*]')) AS c
  FROM m1
),
bhx_menu AS (
  SELECT run_id, store_id, CAST(menu_pos AS INTEGER) AS menu_pos, CAST(child_pos AS INTEGER) AS child_pos,
    parent_menu, json_extract_string(c, '$.name') AS name, json_extract_string(c, '$.url') AS url,
    fetched_at, province_id, ward_id, district_id
  FROM m2
),
trees AS (SELECT DISTINCT run_id, chain, kind, store_id, province_id, district_id, ward_id, link, page, http_status, fetched_at, body, j
          FROM p WHERE kind = 'wm_categories' AND error IS NULL),
t1 AS (
  SELECT run_id, generate_subscripts(json_extract(j, '$.data[*]'), 1) - 1 AS node_pos,
         unnest(json_extract(j, '$.data[*]')) AS n
  FROM trees
),
t_top AS (
  SELECT run_id, node_pos, NULL::BIGINT AS child_pos, json_extract_string(n, '$.parent.name') AS name,
    json_extract_string(n, '$.parent.code') AS code, json_extract_string(n, '$.parent.seoName') AS seo_name,
    NULL::VARCHAR AS parent_name
  FROM t1
),
t2 AS (
  SELECT run_id, node_pos, json_extract_string(n, '$.parent.name') AS parent_name,
    generate_subscripts(json_extract(n, '$.lstChild[*]'), 1) - 1 AS child_pos,
    unnest(json_extract(n, '$.lstChild[*]')) AS c
  FROM t1
),
t_kids AS (
  SELECT run_id, node_pos, child_pos, json_extract_string(c, '$.parent.name') AS name,
    json_extract_string(c, '$.parent.code') AS code, json_extract_string(c, '$.parent.seoName') AS seo_name, parent_name
  FROM t2
),
wm_tree AS (
  SELECT run_id, CAST(node_pos AS INTEGER) AS node_pos, CAST(child_pos AS INTEGER) AS child_pos, name, code, seo_name, parent_name
  FROM (SELECT * FROM t_top UNION ALL SELECT * FROM t_kids)
  WHERE seo_name IS NOT NULL AND seo_name <> ''
),
nodes AS (
  SELECT 'BHX' AS chain, run_id, store_id, menu_pos, child_pos, url AS link, name AS source_name, parent_menu FROM bhx_menu
  UNION ALL
  SELECT 'WM', run_id, NULL, node_pos, child_pos, seo_name, name, parent_name FROM wm_tree
),
mapped AS (
  SELECT n.chain, n.run_id, n.store_id, n.menu_pos, n.child_pos, n.link, n.source_name, t.category, n.parent_menu
  FROM nodes n JOIN taxonomy t ON t.chain = n.chain AND t.source_name = n.source_name
),
bhx_cat AS (
  SELECT l.*, m.category FROM bhx_l l
  JOIN (SELECT DISTINCT run_id, store_id, link, category FROM mapped WHERE chain = 'BHX') m
    ON m.run_id = l.run_id AND m.store_id = l.store_id AND m.link = l.link
  WHERE l.reject_reason IS NULL
),
wm_cat AS (
  SELECT l.*, m.category FROM wm_l l
  JOIN (SELECT DISTINCT run_id, link, category FROM mapped WHERE chain = 'WM') m
    ON m.run_id = l.run_id AND m.link = l.link
  WHERE l.reject_reason IS NULL
)
, lk0 AS (
  SELECT chain, run_id, store_id, link, page, pos, category, coalesce(name, '') AS name FROM bhx_cat
  UNION ALL SELECT chain, run_id, store_id, link, page, pos, category, regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') FROM wm_cat),
cache AS (
  SELECT category, name,
    arg_max_null(name_en, (name_en IS NOT NULL, coalesce(name_en, ''), crawled_at, chain, store_id, sku, token_ngrams IS NOT NULL, coalesce(token_ngrams, []))) AS name_en,
    arg_max_null(token_ngrams, (name_en IS NOT NULL, coalesce(name_en, ''), crawled_at, chain, store_id, sku, token_ngrams IS NOT NULL, coalesce(token_ngrams, []))) AS token_ngrams
  FROM catalog_base GROUP BY category, name),
bw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, store_id, id ORDER BY fetched_at DESC, link DESC, page DESC, pos DESC, run_id DESC) AS rn FROM bhx_cat) WHERE rn = 1),
ww AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, store_id, id ORDER BY fetched_at DESC, link DESC, page DESC, pos DESC, run_id DESC) AS rn FROM wm_cat) WHERE rn = 1),
bq AS (SELECT *, lower(coalesce(name, '')) AS s, lower(coalesce(unit, '')) AS u,
          coalesce(TRY_CAST(regexp_replace(net_unit_value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE), 0) AS v FROM bw),
bq2 AS (SELECT *, 
  CASE
    WHEN (regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 2) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 2) AS DOUBLE)) END)
    WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) END)
    WHEN len(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)) > 0 THEN TRY_CAST(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)[-1] AS DOUBLE)
    ELSE 1.0 END AS name_value,
  CASE
    WHEN (regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) END)
    WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) END)
    WHEN len(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)) > 0 THEN regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 2)[-1]
    ELSE u END AS name_unit FROM bq),
bq3 AS (SELECT *, CASE
      WHEN u = 'kg' THEN v * 1000
      WHEN u = 'lít' THEN v * 1000
      WHEN u NOT IN ('g', 'ml') AND (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*kg', 0) <> '') THEN TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*kg', 1) AS DOUBLE) * 1000
      WHEN u = 'túi 1kg' THEN v * 1000
      WHEN u = 'túi' AND contains(s, 'trái') THEN 700.0
      WHEN u IN ('hộp', 'vỉ') AND contains(s, 'quả') AND (CASE WHEN u = 'hộp' THEN len(regexp_extract_all(s, 'hộp[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) ELSE len(regexp_extract_all(s, 'vỉ[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) END) > 0 THEN (CASE WHEN u = 'hộp' THEN list_sum(list_transform(regexp_extract_all(s, 'hộp[\s\p{Z}\x{85}]*(\p{Nd}+)', 1), lambda x: TRY_CAST(x AS DOUBLE))) ELSE list_sum(list_transform(regexp_extract_all(s, 'vỉ[\s\p{Z}\x{85}]*(\p{Nd}+)', 1), lambda x: TRY_CAST(x AS DOUBLE))) END)
      WHEN (regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 0) <> '') THEN TRY_CAST(regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 2) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 3) AS DOUBLE)
      WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) END)
      WHEN name_value = 0 THEN CASE WHEN v = 0 THEN 1.0 ELSE v END
      ELSE name_value END AS q_value, CASE
      WHEN u = 'kg' THEN 'g'
      WHEN u = 'lít' THEN 'ml'
      WHEN u NOT IN ('g', 'ml') AND (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*kg', 0) <> '') THEN u
      WHEN u = 'túi 1kg' THEN 'túi'
      WHEN u = 'túi' AND contains(s, 'trái') THEN u
      WHEN u IN ('hộp', 'vỉ') AND contains(s, 'quả') AND (CASE WHEN u = 'hộp' THEN len(regexp_extract_all(s, 'hộp[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) ELSE len(regexp_extract_all(s, 'vỉ[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) END) > 0 THEN u
      WHEN (regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 0) <> '') THEN u
      WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) END)
      WHEN name_value = 0 THEN u
      ELSE name_unit END AS q_unit,
          CASE WHEN coalesce(len(campaigns), 0) > 0 THEN campaigns[1].productPrice
               WHEN coalesce(len(product_prices), 0) > 0 THEN product_prices[1] END AS b FROM bq2),
brec AS (
  SELECT id AS sku, store_id, 'BHX' AS chain, category, coalesce(name, '') AS name, q_unit AS unit, q_value AS net_unit_value,
    b.price AS price, b.sysPrice AS sys_price, b.discountPercent AS discount_percent,
    coalesce(nullif(b.startTime, ''), b.poDate) AS date_begin, coalesce(nullif(b.dueTime, ''), b.poDate) AS date_end,
    'https://www.bachhoaxanh.com' || coalesce(url, '') AS url, coalesce(avatar, '') AS image,
    coalesce(promotion_text, '') AS promotion, fetched_at AS crawled_at, coalesce(name, '') AS lookup, false AS drop_failed
  FROM bq3),
wq AS (SELECT *, lower(coalesce(name, '')) AS s, lower(coalesce(uom, '')) AS u,
          coalesce(TRY_CAST(regexp_replace(quantity_per_unit, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE), 1) AS v,
          coalesce(TRY_CAST(regexp_replace(price, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE), 0) AS orig,
          coalesce(TRY_CAST(regexp_replace(sale_price, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE), 0) AS sale FROM ww),
wq2 AS (SELECT *, 
  CASE
    WHEN (regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 2) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 2) AS DOUBLE)) END)
    WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) END)
    WHEN len(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)) > 0 THEN TRY_CAST(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)[-1] AS DOUBLE)
    ELSE 1.0 END AS name_value,
  CASE
    WHEN (regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)', 3) END)
    WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(ml|g|kg|l|lít)[\s\p{Z}\x{85}]*[x×*][\s\p{Z}\x{85}]*(\p{Nd}+)', 2) END)
    WHEN len(regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 1)) > 0 THEN regexp_extract_all(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|gói|l)(?:[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]|$)', 2)[-1]
    ELSE u END AS name_unit FROM wq),
wq3 AS (SELECT *, CASE
      WHEN u = 'kg' THEN v * 1000
      WHEN u = 'lít' THEN v * 1000
      WHEN u NOT IN ('g', 'ml') AND (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*kg', 0) <> '') THEN TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*kg', 1) AS DOUBLE) * 1000
      WHEN u = 'túi 1kg' THEN v * 1000
      WHEN u = 'túi' AND contains(s, 'trái') THEN 700.0
      WHEN u IN ('hộp', 'vỉ') AND contains(s, 'quả') AND (CASE WHEN u = 'hộp' THEN len(regexp_extract_all(s, 'hộp[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) ELSE len(regexp_extract_all(s, 'vỉ[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) END) > 0 THEN (CASE WHEN u = 'hộp' THEN list_sum(list_transform(regexp_extract_all(s, 'hộp[\s\p{Z}\x{85}]*(\p{Nd}+)', 1), lambda x: TRY_CAST(x AS DOUBLE))) ELSE list_sum(list_transform(regexp_extract_all(s, 'vỉ[\s\p{Z}\x{85}]*(\p{Nd}+)', 1), lambda x: TRY_CAST(x AS DOUBLE))) END)
      WHEN (regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 0) <> '') THEN TRY_CAST(regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 2) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 3) AS DOUBLE)
      WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('kg', 'l', 'lít') THEN (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) * 1000 ELSE (TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 1) AS DOUBLE) * TRY_CAST(regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 3) AS DOUBLE)) END)
      WHEN name_value = 0 THEN CASE WHEN v = 0 THEN 1.0 ELSE v END
      ELSE name_value END AS q_value, CASE
      WHEN u = 'kg' THEN 'g'
      WHEN u = 'lít' THEN 'ml'
      WHEN u NOT IN ('g', 'ml') AND (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*kg', 0) <> '') THEN u
      WHEN u = 'túi 1kg' THEN 'túi'
      WHEN u = 'túi' AND contains(s, 'trái') THEN u
      WHEN u IN ('hộp', 'vỉ') AND contains(s, 'quả') AND (CASE WHEN u = 'hộp' THEN len(regexp_extract_all(s, 'hộp[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) ELSE len(regexp_extract_all(s, 'vỉ[\s\p{Z}\x{85}]*(\p{Nd}+)', 1)) END) > 0 THEN u
      WHEN (regexp_extract(s, '(thùng|lốc)[\s\p{Z}\x{85}]*(\p{Nd}+).*?(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml)', 0) <> '') THEN u
      WHEN (regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 0) <> '') THEN (CASE WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) = 'kg' THEN 'g' WHEN regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) IN ('l', 'lít') THEN 'ml' ELSE regexp_extract(s, '(\p{Nd}+(?:\.\p{Nd}+)?)[\s\p{Z}\x{85}]*(g|ml|lít|kg|l)[^\p{Nd}]*(?:lốc|thùng|combo|set|chai|lon|hũ)?[\s\p{Z}\x{85}]*(\p{Nd}+)', 2) END)
      WHEN name_value = 0 THEN u
      ELSE name_unit END AS q_unit FROM wq2),
wrec AS (
  SELECT id AS sku, store_id, 'WM' AS chain, category, regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS name, lower(q_unit) AS unit, q_value AS net_unit_value,
    CASE WHEN sale <> 0 THEN sale ELSE orig END AS price, orig AS sys_price,
    CASE WHEN orig > 0 THEN round_even((orig - sale) / orig * 100, 2) ELSE 0 END AS discount_percent,
    strftime(fetched_at AT TIME ZONE 'Asia/Ho_Chi_Minh', '%Y-%m-%d') AS date_begin,
    strftime(fetched_at AT TIME ZONE 'Asia/Ho_Chi_Minh', '%Y-%m-%d') AS date_end,
    nullif(media_url, '') AS url, nullif(media_url, '') AS image, coalesce(promotion_text, '') AS promotion,
    fetched_at AS crawled_at, regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS lookup, true AS drop_failed
  FROM wq3),
recs AS (SELECT * FROM brec),
hits AS (SELECT r.*, c.category IS NOT NULL AS cache_hit, c.name_en AS c_name_en, c.token_ngrams AS c_ngrams
         FROM recs r LEFT JOIN cache c ON c.category = r.category AND c.name = r.lookup),
names AS (SELECT DISTINCT lookup AS name FROM hits WHERE NOT cache_hit),
toks AS (
  SELECT name, generate_subscripts(t, 1) AS i, unnest(t) AS tok
  FROM (SELECT name, list_filter(regexp_split_to_array(lower(name), '[\s\p{Z}\x{85}]+'), lambda x: x <> '') AS t FROM names)),
tr AS (
  SELECT toks.name, toks.i,
    CASE WHEN regexp_matches(toks.tok, '\p{Nd}') THEN toks.tok WHEN g.word IS NOT NULL THEN g.english ELSE toks.tok END AS out,
    NOT regexp_matches(toks.tok, '\p{Nd}') AND g.word IS NOT NULL AND g.english IS NULL AS fails
  FROM toks LEFT JOIN glossary g ON g.word = toks.tok),
agg AS (SELECT name, bool_or(fails) AS fail, string_agg(out, ' ' ORDER BY i) AS joined FROM tr GROUP BY name),
translated AS (SELECT n.name, CASE WHEN coalesce(a.fail, false) THEN '' ELSE coalesce(a.joined, '') END AS name_en
               FROM names n LEFT JOIN agg a ON a.name = n.name),
feed0 AS (
  SELECT h.*, CASE WHEN cache_hit THEN c_name_en ELSE coalesce(t.name_en, '') END AS name_en_x
  FROM hits h LEFT JOIN translated t ON t.name = h.lookup),
feed AS (
  SELECT sku, store_id, chain, category, name, name_en_x AS name_en,
    CASE WHEN cache_hit THEN c_ngrams ELSE flatten(list_transform(
      list_filter(regexp_split_to_array(lower(coalesce(name_en_x, '')), '[\s\p{Z}\x{85}]+'), lambda x: length(x) >= 2),
      lambda t: list_transform(range(1, length(t)), lambda i: substring(t, i, 2)))) END AS token_ngrams,
    unit, net_unit_value, price, sys_price, discount_percent, date_begin, date_end, url, image, promotion, crawled_at
  FROM feed0 WHERE NOT (drop_failed AND NOT cache_hit AND name_en_x = ''))
SELECT sku, store_id, chain, category, name, name_en, token_ngrams, unit, net_unit_value, price, sys_price, discount_percent, date_begin, date_end, url, image, promotion, crawled_at FROM feed
