-- Shared prefix (DuckDB): the day's requests per responding carrier and fare summaries, day 2026-02-06.
WITH reqs AS (
    SELECT DISTINCT ON (request_id) * FROM shop_requests WHERE CAST(timezone('UTC', shop_dttm) AS DATE) = DATE '2026-02-06'
),
pairs AS (SELECT DISTINCT request_id, carrier_cd FROM shop_responses),
excluded AS (SELECT DISTINCT lookup_key FROM shop_lookups WHERE lookup_name = 'excluded_source'),
day_requests AS (
    SELECT r.request_id, p.carrier_cd, timezone('UTC', r.shop_dttm) AS shop_dttm, r.pcc, r.origin_cd, r.destination_cd, r.source_cd
    FROM reqs r JOIN pairs p ON p.request_id = r.request_id
    LEFT JOIN carrier_config c ON c.carrier_cd = p.carrier_cd
    WHERE r.source_cd NOT IN (SELECT lookup_key FROM excluded) OR coalesce(c.included_robotic_flag, false)
),
day_responses AS (
    SELECT * FROM shop_responses WHERE CAST(timezone('UTC', shop_dttm) AS DATE) = DATE '2026-02-06' AND fare_amt IS NOT NULL
),
summary AS (
    SELECT request_id, carrier_cd, max(currency_cd) AS currency_cd, count(*) AS option_count, min(fare_amt) AS min_fare,
           CAST(min(fare_amt) AS DOUBLE) / min(min(fare_amt)) OVER (PARTITION BY request_id) AS fair_index
    FROM day_responses GROUP BY request_id, carrier_cd
)
