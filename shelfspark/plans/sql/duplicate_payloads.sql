WITH g AS (SELECT run_id, chain, kind, store_id, province_id, district_id, ward_id, link, page, http_status, fetched_at, body, count(*) AS copies FROM payloads GROUP BY ALL)
SELECT run_id, chain, kind, store_id, link, page, fetched_at, copies::BIGINT AS copies FROM g WHERE copies > 1
