-- Day requests matched to carrier fare summaries (DuckDB).
{shopping_day}
SELECT r.request_id, r.carrier_cd, r.shop_dttm, r.origin_cd, r.destination_cd, s.min_fare, s.fair_index
FROM day_requests r JOIN summary s ON s.request_id = r.request_id AND s.carrier_cd = r.carrier_cd
