-- Requests priced and lowest fares offered per market and carrier (DuckDB).
WITH people AS (
  SELECT DISTINCT request_id, upper(origin_cd) AS origin_cd, upper(destination_cd) AS destination_cd
  FROM shop_requests
  WHERE source_cd NOT IN (SELECT lookup_key FROM shop_lookups WHERE lookup_name = 'excluded_source')
), priced AS (
  SELECT p.*, r.carrier_cd, min(r.fare_amt) AS fare
  FROM people p JOIN shop_responses r USING (request_id)
  WHERE r.fare_amt IS NOT NULL GROUP BY ALL
), best AS (SELECT request_id, min(fare) AS lowest FROM priced GROUP BY request_id)
SELECT origin_cd, destination_cd, carrier_cd, count(*) AS request_count,
       count(*) FILTER (fare = lowest) AS lowest_count,
       count(*) FILTER (fare = lowest) / count(*) AS lowest_share
FROM priced JOIN best USING (request_id) GROUP BY ALL
