WITH ss AS (
  SELECT *, CASE WHEN chain = 'BHX' THEN 'BHX' WHEN chain IN ('winmart', 'winmart+') THEN 'WM' END AS family
  FROM stores WHERE store_id IS NOT NULL),
rk AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY store_id, _id."$oid") AS rank FROM ss WHERE family IS NOT NULL)
SELECT family, rank::INTEGER AS rank, store_id,
  CASE WHEN family = 'BHX' THEN coalesce(provinceId, 3) END::BIGINT AS province_id,
  CASE WHEN family = 'BHX' THEN coalesce(wardId, 4946) END::BIGINT AS ward_id,
  CASE WHEN family = 'BHX' THEN coalesce(districtId, 0) END::BIGINT AS district_id
FROM rk WHERE rank <= 3
