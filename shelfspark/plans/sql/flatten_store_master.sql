WITH s AS (SELECT * FROM stores)
SELECT _id."$oid" AS store_oid, store_id, chain, store_name, name, provinceId, wardId, districtId, imageUrl, totalScore, reviewsCount, phone, url FROM s
