WITH soc AS (
  SELECT _id."$oid" AS store_oid, store_id, chain, CASE WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' THEN 'BHX' WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('winmart', 'winmart+') THEN 'WM' END AS family,
    coalesce(CASE WHEN CASE WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' THEN 'BHX' WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('winmart', 'winmart+') THEN 'WM' END = 'BHX' THEN store_name ELSE name END, '') AS title
  FROM stores WHERE CASE WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' THEN 'BHX' WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('winmart', 'winmart+') THEN 'WM' END IS NOT NULL)
SELECT * FROM soc
