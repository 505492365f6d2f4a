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
)
SELECT * FROM bhx_products
