-- Agencies with more than 200 opted-in vendors (DuckDB).
{optin_chain}
SELECT pcc, count(*) AS vendor_count FROM state WHERE action_cd = 'A' GROUP BY pcc HAVING count(*) > 200
