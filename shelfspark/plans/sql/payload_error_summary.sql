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
)
SELECT chain, kind, coalesce(error, 'ok') AS error, count(*)::BIGINT AS rows,
  count(DISTINCT run_id)::BIGINT AS runs, count(DISTINCT store_id)::BIGINT AS stores
FROM p GROUP BY ALL
