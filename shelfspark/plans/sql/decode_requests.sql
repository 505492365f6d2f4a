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
  FROM r3)
SELECT * FROM decoded
