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
)
SELECT run_id, store_id, category,
  coalesce(list_sort(list(DISTINCT link) FILTER (WHERE link IS NOT NULL AND link <> '')), []) AS links,
  count(DISTINCT link) FILTER (WHERE link IS NOT NULL AND link <> '')::BIGINT AS n_links
FROM mapped WHERE chain = 'BHX' GROUP BY run_id, store_id, category
