-- The day's responses with branded-fare names (DuckDB).
WITH lk AS (SELECT lookup_name, lookup_key, min(lookup_value) AS v FROM shop_lookups GROUP BY ALL)
SELECT r.request_id, r.option_no, r.carrier_cd, r.brand_cd, g.v AS group_name, s.v AS subgroup_name, c.v AS category_set
FROM shop_responses r
LEFT JOIN lk g ON g.lookup_name = 'groupprefix' AND g.lookup_key = substr(r.brand_cd, 1, 2)
LEFT JOIN lk s ON s.lookup_name = 'subgroupprefix' AND s.lookup_key = substr(r.brand_cd, 3, 2)
LEFT JOIN lk c ON c.lookup_name = 'category_set' AND c.lookup_key = substr(r.brand_cd, 1, 2) || '_' || substr(r.brand_cd, 3, 2)
WHERE CAST(timezone('UTC', r.shop_dttm) AS DATE) = DATE '2026-02-06'
