WITH soc AS (
  SELECT _id."$oid" AS store_oid, store_id, chain, CASE WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' THEN 'BHX' WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('winmart', 'winmart+') THEN 'WM' END AS family,
    coalesce(CASE WHEN CASE WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' THEN 'BHX' WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('winmart', 'winmart+') THEN 'WM' END = 'BHX' THEN store_name ELSE name END, '') AS title
  FROM stores WHERE CASE WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'bhx' THEN 'BHX' WHEN lower(regexp_replace(chain, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('winmart', 'winmart+') THEN 'WM' END IS NOT NULL)
SELECT 'store' AS source, store_oid AS ref, family AS profile, title, CASE WHEN family = 'BHX' THEN regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '(siêu thị|bách hóa xanh|bách hoá xanh|xanh|bhx)', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') WHEN family = 'WM' THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '(siêu thị|cửa hàng|ch|winmart\+?|vinmart\+?|win\+?|wm\+?|wm|win)', '', 'g'), '[^a-zA-Z0-9\s\p{Z}\x{85}]', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END AS norm_title FROM soc
UNION ALL
SELECT 'place', CAST(pos AS VARCHAR), chain, coalesce(title, ''), CASE WHEN chain = 'BHX' THEN regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '(siêu thị|bách hóa xanh|bách hoá xanh|xanh|bhx)', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') WHEN chain = 'WM' THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '(siêu thị|cửa hàng|ch|winmart\+?|vinmart\+?|win\+?|wm\+?|wm|win)', '', 'g'), '[^a-zA-Z0-9\s\p{Z}\x{85}]', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END FROM places
